"""Personal data in texts: patterns propose spans, boosted trees decide on the doubtful ones.

High-recall patterns propose overlapping candidates. Those that pass their kind's checks are
certain. Boosted trees learn from these and from a few examples of other layouts what such a span
and its surroundings look like, and add further candidates above a threshold that is calibrated for each kind. All row work is Spark
column expressions: the fitted trees are turned into one as well.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.session import run_folder

KINDS = ("email", "ip", "card", "phone")
# Generators: (kind, pattern). The first of each kind is its exact form, with possessive loops so
# that very long runs of digits or letters take linear time. The others also propose other layouts.
GENERATORS = (
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[\x20-]?[0-9]){9,}+"),  # shorter numbers are no cards
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("phone", r"(?<![0-9.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"),
    # With a trunk zero or 00 and the country, but no date: 06 12 34 56 78, 030 1234567, (0171) 123-4567.
    ("phone", r"(?<![0-9A-Za-z.,:/+-])(?![0-9]{2}[./-][0-9]{2}[./-][0-9]{4}(?![0-9]))\(?0[0-9]{1,4}\)?(?:[\x20./-]{1,3}[0-9]{1,8}){1,6}(?![0-9:])"),
    # Nine digits, as in Spain: 612 345 678, 912 34 56 78.
    ("phone", r"(?<![0-9A-Za-z.,:/+-])(?<![0-9]\x20)[6-9][0-9]{2}(?:(?:[\x20.-][0-9]{3}){2}|(?:[\x20.-][0-9]{2}){3})(?![\x20.,:-]?[0-9])"),
    ("phone", r"(?<![0-9A-Za-z.,:/+-])(?:0[1-9][0-9]{8,9}|[6-9][0-9]{8})(?![0-9A-Za-z]|[.,:-][0-9])"),
    # name (at) host.com, name [at] host [dot] com, name at host dot com
    ("email", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:[\[({<]\x20?(?:at|@|arroba|arobase|ät)\x20?[\])}>]|\x20@)\x20?[a-z0-9-]{1,63}+"
              r"(?:(?:\.|\x20?[\[({<]\x20?(?:dot|punkt|punto|point|\.)\x20?[\])}>]\x20?|\x20(?:dot|punkt|punto|point)\x20)[a-z0-9-]{1,63}+)++"),
    ("email", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20(?:at|arroba|arobase|ät)\x20[a-z0-9-]{1,63}+(?:\x20(?:dot|punkt|punto|point)\x20[a-z0-9-]{2,63}+)++"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[\x20\u00a0\u2009\u202f._/\u2010-\u2013-]{1,3}[0-9]{2,7}){2,4}(?![0-9])"),
    ("ip", r"(?<![0-9])[0-9]{1,3}(?:\x20?[\[(]\x20?(?:\.|dot)\x20?[\])]\x20?[0-9]{1,3}){3}(?![0-9])"),
    ("ip", r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])"),
)
# Made-up examples of layouts that a corpus may hold without their exact forms, and of numbers that are no personal data.
PERSONAL = {
    "phone": (
        "Tel. 06 12 34 56 78", "appelez le 01.23.45.67.89 demain", "Tel: 030 1234567", "Telefon (0171) 123-4567.", "unter 089/12345678 erreichbar",
        "ruf 0049 30 1234567 an", "le 06 98 76 54 32 ou", "und 040 7654321 oder", "au 07-11-22-33-44.", "llama al 612 345 678 hoy", "tel. 912 34 56 78",
        "o 698 765 432 si", "call (202) 555-0143 now", "or 202-555-0143.", "tel 0612345678", "Handy: 01701234567", "móvil 612345678",
    ),
    "email": ("mail jane (at) host.example", "an max [at] host [dot] example", "write to jane at host dot example", "jane @ host.example"),
    "card": ("card 4111.1111.1111.1111 paid", "carte 5500/0000/0000/0004", "Karte 4111_1111_1111_1111", "card 3782.822463.10005"),
    "ip": ("from 192[.]0[.]2[.]17 today", "host 2001:db8:0:0:0:0:0:17", "at 2001:db8:1::17 and"),
}
OTHER = (
    "order 0612345678", "id 698765432 of", "code 0123456789 in", "a total of 812345678 units", "number 4111.1111.1111.1112 of", "ref 5500/0000/0000/0005",
    "lot 1234_5678_9012_3456", "scores 01 02 03 04", "steps 00 01 02", "serial 0001 0002 0003 0004 0005 0006", "part 007-12", "items 01 - 12",
    "total 698.765.432 EUR", "$ 712 345 678", "300[.]1[.]1[.]1",
)
SPAN = "array<struct<kind:int,start:bigint,end:bigint,value:string,exact:boolean,certain:boolean,features:array<double>>>"
BARE = "array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as text of a column expression over ``c.features``, and a threshold per kind."""

    expression: str | None = None
    thresholds: dict[int, float] = field(default_factory=dict)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _checked(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        part = lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.ltrim(p, F.lit("0")).try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\."), part)
    size = F.length(_digits(value))
    return size.between(16, 19) & F.call_function("luhn_check", _digits(value)) if kind == "card" else size.between(8, 15)


def _features(generator: int, c: Column) -> Column:
    """Format of the value and signs of its surroundings; not the country prefix, which many numbers lack.

    Lengths end at 20, and the largest number counts by its binary digits (over 8: no part of an IP address).
    """
    value, digits = c["value"], F.length(_digits(c["value"]))
    yes = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    numbers = F.transform(F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), lambda n: F.coalesce(n.try_cast("long"), F.lit(2**63 - 1)))
    kind = KINDS.index(GENERATORS[generator][0])
    return F.array(
        F.lit(float(kind)), F.least(digits, F.lit(20)).cast("double"), F.least(F.length(value) - digits, F.lit(20)).cast("double"),
        yes(F.call_function("luhn_check", _digits(value))), yes(value.contains(".")), yes(value.contains("-")), yes(value.contains(")")),
        F.length(F.bin(F.coalesce(F.array_max(numbers), F.lit(0)))).cast("double"), F.lit(float(generator)),
        yes(c["before"].rlike(r"(?i)(?:t[eé]l|phone|call|fax|mobil|m[oó]vil|handy|ruf|appel|llam|whatsapp|contact|kontakt)[^0-9]*$")),
        yes(c["before"].rlike(r"[$€£#]\s?$") | c["after"].rlike(r"(?i)^\s?(?:[$€£%]|eur|usd|dollar)")),
        yes(c["before"].rlike(r"[A-Za-z0-9=\"']$")), yes(c["after"].rlike(r"^[A-Za-z0-9\"']")), yes(c["before"].rlike(r"[A-Za-z,.]\s$")),
    )


def _span(generator: int):
    """Function from a bare match of a generator to a candidate."""
    kind = GENERATORS[generator][0]

    def span(c: Column) -> Column:
        certain = _checked(kind, c["value"]) if generator < len(KINDS) else F.lit(False)
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value"),
                        F.lit(generator < len(KINDS)).alias("exact"), certain.alias("certain"), _features(generator, c).alias("features"))

    return span


def _running_sums(numbers: str) -> str:
    """SQL for the running sums of an array: within blocks of 256 first, so that no long array is copied for each element."""
    grow = "(sums, x) -> concat(sums, array(element_at(sums, -1) + x))"
    return f"""transform(array({numbers}), all -> transform(array(
        transform(sequence(0, greatest(size(all) - 1, 0) div 256), b -> aggregate(slice(all, b * 256 + 1, 256), array(0L), {grow}))), blocks ->
            transform(array(aggregate(transform(blocks, b -> element_at(b, -1)), array(0L), {grow})), before ->
                flatten(transform(blocks, (b, i) -> transform(slice(b, 2, 256), x -> x + before[i]))))[0])[0])[0]"""


def _with_candidates(documents: DataFrame, text: str, column: str) -> DataFrame:
    """Spans of every generator, each in the order of the text, in ``column``."""
    df = documents.withColumn(f"{column} in", F.coalesce(F.col(text), F.lit("")))
    value = F.col(f"{column} in")
    all_hits, all_gaps, all_spans, found = {}, {}, {}, []
    for number, (kind, pattern) in enumerate(GENERATORS):
        hits, gaps, spans = (f"{column} {part} {number}" for part in ("hits", "gaps", "spans"))
        written = r"(?i)[\])}>\x20](?:@|at|arroba|arobase|ät)[\])}>\x20]|[\[({<]\x20?(?:@|at|arroba|arobase|ät)\x20?[\])}>]"
        exact = number < len(KINDS)
        needed = {
            "email": F.contains(value, F.lit("@")) if exact else value.rlike(written),
            "phone": F.contains(value, F.lit("+")) if exact else value.rlike("[0-9][^0-9]?[0-9]"),
        }.get(kind, value.rlike("[0-9][^0-9]?[0-9]"))
        if kind == "ip" and exact:
            needed = value.rlike(r"[0-9]\.[0-9]")
        all_hits[hits] = F.when(needed, F.regexp_extract_all(value, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
        all_gaps[gaps] = F.when(F.size(hits) > 0, F.split(value, pattern, -1)).otherwise(F.array().cast("array<string>"))
        # What stands between the matches gives their places.
        all_spans[spans] = F.expr(f"""
            transform(array({_running_sums(f"transform(`{hits}`, (v, i) -> cast(length(`{gaps}`[i]) + length(v) as bigint))")}), ends ->
                transform(`{hits}`, (v, i) -> named_struct(
                    'start', ends[i] - length(v), 'end', ends[i], 'value', v,
                    'before', right(`{gaps}`[i], 12), 'after', left(`{gaps}`[i + 1], 12))))[0]""").cast(BARE)
        fewest = {"ip": 4 if number < len(KINDS) else 0, "card": 10 if number < len(KINDS) else 13, "phone": 4 if number < len(KINDS) else 9}
        long_enough = F.filter(spans, lambda c: F.length(_digits(c["value"])) >= fewest[kind]) if kind != "email" else F.col(spans)

        found.append(F.transform(long_enough, _span(number)).cast(SPAN))
    # A step for all generators at once: the plan stays short.
    for step in (all_hits, all_gaps, all_spans):
        df = df.withColumns(step)
    return df.withColumn(column, F.concat(*found)).select(*(documents[c] for c in documents.columns), column)


def _tree(lines: list[str]) -> str:
    """One tree of the model's printed form as nested CASE expressions; takes its lines off the list."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return f"{float(line.split(':')[1])!r}D"
    _, _, number, sign, bound = line.strip("()").replace("(", "").replace(")", "").split()[:5]
    yes = _tree(lines)
    lines.pop(0)  # Else
    return f"(case when c.features[{int(number)}] {sign} {float(bound)!r}D then {yes} else {_tree(lines)} end)"


def _expression(model: GBTClassificationModel) -> str:
    """Probability of the fitted trees as SQL over a candidate ``c``."""
    lines, trees = model.toDebugString.splitlines(), []
    while lines:
        line = lines.pop(0).strip()
        if line.startswith("Tree "):
            trees.append(f"{float(line.split('weight')[1].strip(' ):'))!r}D * {_tree(lines)}")
    return f"(1 / (1 + exp(-2 * ({' + '.join(trees)}))))"


def fit_spans(documents: DataFrame, precision: float = 0.98, rounds: int = 10) -> SpanModel:
    """Learn from the texts' own candidates: one that overlaps a certain one of its kind is a hit, one in
    its kind's exact form that fails the checks is not. For other layouts there are examples, which
    together weigh as much as the texts' candidates.

    The candidates of all documents train (two thirds) and calibrate, as counts of those with equal
    features. Per kind, the threshold is the lowest with at least ``precision`` hits among the
    calibration candidates above it. Without documents the model adds no spans.
    """
    example = lambda text, kind: F.struct(F.lit(text).alias("text"), F.lit(kind).alias("known"))
    examples = F.array(*(example(t, KINDS.index(k)) for k, texts in PERSONAL.items() for t in texts), *(example(t, -1) for t in OTHER))
    examples = documents.sparkSession.range(0, 1, 1, 1).select(F.explode(examples).alias("x")).select("x.*")
    texts = documents.select("text", F.lit(None).cast("int").alias("known"))
    spans = _with_candidates(texts.union(examples), "text", "candidates")
    hit = lambda c: F.exists("candidates", lambda o: o["certain"] & (o["kind"] == c["kind"]) & (o["start"] < c["end"]) & (c["start"] < o["end"]))
    marked = spans.select(F.explode(F.transform("candidates", lambda c: F.struct(c.alias("c"), F.coalesce(F.col("known") == c["kind"], hit(c)).cast("double").alias("label")))).alias("x"), "known")
    marked = marked.select("x.c", "x.label", F.col("known").isNotNull().alias("example")).where("label = 1 or c.exact or example")
    # Features take few values, so the counts stay small however many candidates there are.
    keys = ["features", "label", "example", "trains"]
    trains = (F.pmod(F.xxhash64("c.value", "c.start"), F.lit(3)) > 0).alias("trains")
    counted = marked.select("c.features", "label", "example", trains).groupBy(*keys).agg(F.count("*").alias("n"))
    # Read from a table, the many passes below do not carry the long plan of the search.
    folder = run_folder(documents.sparkSession, "span-counts")
    counted.write.parquet(folder)
    counts = documents.sparkSession.read.schema(counted.schema).parquet(folder).persist()
    try:
        rows, own, given = counts.agg(F.count("*"), F.sum(F.when(F.col("example"), 0).otherwise(F.col("n"))), F.sum(F.when(F.col("example"), F.col("n")))).first()
        if not own and documents.isEmpty():
            return SpanModel()
        weight = (F.col("n") * F.when(F.col("example"), max(own / given, 1.0)).otherwise(1.0)).alias("weight")
        train = counts.where("example or trains").select("label", weight, array_to_vector("features").alias("features"))
        # Fitting takes over a hundred short passes. In order, equal counts give equal trees.
        train = train.coalesce(1 + rows // 20_000).sortWithinPartitions("features", "label", "weight")
        expression = _expression(GBTClassifier(maxIter=rounds, maxDepth=4, seed=7, weightCol="weight").fit(train))
        levels = (
            counts.where("example or not trains").withColumn("c", F.struct("features"))
            .select(F.col("features")[0].cast("int").alias("kind"), F.floor(F.expr(expression) * 100).alias("level"), "label", "n")
            .groupBy("kind", "level").agg(F.sum(F.col("label") * F.col("n")).alias("hits"), F.sum("n").alias("n")).collect()  # at most 101 levels a kind
        )
    finally:
        counts.unpersist()
    thresholds: dict[int, float] = {}
    for kind in range(len(KINDS)):
        hits = n = 0
        for row in sorted((r for r in levels if r.kind == kind), key=lambda r: -r.level):
            hits, n = hits + row.hits, n + row.n
            if hits >= precision * n:
                thresholds[kind] = max(row.level / 100, 0.5)
    return SpanModel(expression, thresholds)


def with_personal_data(documents: DataFrame, model: SpanModel, text: str = "text", column: str = "spans") -> DataFrame:
    """Every row of ``documents`` with its spans (kind, start, end, certain), by kind and start.

    Offsets count characters, the end is exclusive. Certain spans always stay; the trees add candidates
    above their kind's threshold that overlap no certain span. A null text has no span.
    """
    df = _with_candidates(documents, text, column)
    certain = F.filter(column, lambda c: c["certain"])
    short = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"), c["certain"].alias("certain"))
    result = F.transform(certain, short)
    if model.expression and model.thresholds:
        bound = "case c.kind " + " ".join(f"when {k} then {t}D" for k, t in model.thresholds.items()) + " else 2D end"
        extra = F.expr(f"""transform(array(filter(`{column}`, c -> c.certain)), sure -> filter(`{column}`, c -> not c.certain
            and {model.expression} >= {bound} and not exists(sure, o -> o.start < c.end and c.start < o.end)))[0]""")
        result = F.concat(result, F.transform(extra, short))
    # Equal spans are neighbours once they are in order.
    ordered = F.transform(F.array(F.array_sort(result)), lambda spans: F.filter(spans, lambda s, i: (i == 0) | (s != F.get(spans, i - 1))))
    return df.withColumn(column, ordered[0])


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(done: Column, s: Column) -> Column:
        piece = F.array(F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), F.get(names, s["kind"]))
        new = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, F.concat(done["pieces"], piece)).otherwise(done["pieces"]).alias("pieces"))

    rest = lambda done: F.concat(F.array_join(done["pieces"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_place, start, step, rest)).otherwise(text)

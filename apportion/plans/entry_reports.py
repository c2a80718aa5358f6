"""Reviews of the ledger down to the single entry or cost centre: entries restated after a month's close,
reversals and what they cancel, expense by dated rule and by level of the hierarchy, and unusual months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.functions.codes import code_suffix
from apportion.functions.numeric import money, money_sum_or_zero
from apportion.operators import ledger
from apportion.operators.hierarchy import leaf_cost_centers
from apportion.operators.validation import valid_rows, with_checks
from apportion.plans.ingest import latest_versions
from apportion.plans.ledger_reports import monthly_spend_series, spend_by_cost_center
from apportion.plans.restatement import known_versions
from apportion.sources.tables import read_rule_versions, read_table, read_wall_clock_ledger


def restated_entries(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Entries that changed a month's expense after its close, with what they were then and are now.

    A version of an entry counts at the close of its month if it was the latest one posted by then, and counts
    today if it is the latest of all. Versions for which both hold changed nothing and leave before the grouping.
    """
    config = config or JobConfig()
    versions = known_versions(read_wall_clock_ledger(spark, base_dir), config)
    month = ledger.month_of(F.col("entry_date"))
    counted = ledger.year_expenses(versions, config).select(
        "entry_id", month.alias("month"), code_suffix(F.col("mgmt_code"), config.cc_key_length).alias("cc"), "amount",
        F.coalesce((F.col("since") <= month) & (month < F.coalesce("until", F.lit(13))), F.lit(False)).alias("closing"),
        F.col("latest").alias("current"),
    )
    sides = ("closing", "current")
    entries = counted.where(F.col("closing") != F.col("current")).groupBy("month", "entry_id").agg(
        *(F.max(side).alias(side) for side in sides),
        *(F.max(F.when(F.col(side), F.col(value))).alias(f"{side}_{value}") for side in sides for value in ("cc", "amount")),
    )
    same = F.col("closing_cc").eqNullSafe(F.col("current_cc")) & F.col("closing_amount").eqNullSafe(F.col("current_amount"))
    change = money(F.coalesce("current_amount", F.lit(0)) - F.coalesce("closing_amount", F.lit(0)))
    return entries.where(~(F.col("closing") & F.col("current") & same)).drop(*sides).withColumn("change", change)


def reversal_matching(spark: SparkSession, base_dir: str, config: JobConfig | None = None, days: int = 90) -> DataFrame:
    """Each reversal of the current ledger with the one entry it cancels, if there is one.

    A reversal cancels the latest free entry of its company, code and kind with the opposite amount, dated on
    its day or up to ``days`` days before; reversals choose by date, then entry_id.

    Free entries are thus a stack: an entry lies on the level above those already there, and a reversal takes
    the top one. The height of the stack is a running sum, kept above 0, over one row per day and amount; within
    a day, entries go on before reversals take off. The two partners are neighbours on their level. A partner that
    is too old is none, and nothing below it is younger. No window holds more than one day's entries of one
    amount, or the days of one amount and level, so frequent amounts do not land in one task.
    """
    config = config or JobConfig()
    current = latest_versions(read_table(spark, base_dir, "ledger_entries").drop("memo", "document_no").withColumns(
        {"memo": F.lit(None).cast("string"), "document_no": F.lit(None).cast("string")}))
    rows = valid_rows(with_checks(current, config), config).where("amount <> 0").select(
        "entry_id", "entry_date", "mgmt_code", "amount", "company_id", "kind", F.abs("amount").alias("size"), (F.col("amount") < 0).alias("reversal"))
    same = ["company_id", "mgmt_code", "kind", "size"]
    daily = rows.groupBy(*same, "entry_date").agg(F.count_if(~F.col("reversal")).alias("added"), F.count_if("reversal").alias("taken"))
    days_so_far = Window.partitionBy(*same).orderBy("entry_date")
    total = daily.withColumn("total", F.sum(F.col("added") - F.col("taken")).over(days_so_far))
    height = F.col("total") - F.least(F.lit(0), F.min("total").over(days_so_far))
    heights = total.withColumn("height", height).select(
        *same, "entry_date", "added", F.coalesce(F.lag("height").over(days_so_far), F.lit(0)).alias("before"))
    turn = F.row_number().over(Window.partitionBy(*same, "entry_date", "reversal").orderBy("entry_id"))
    level = F.when(F.col("reversal"), F.col("before") + F.col("added") - F.col("turn") + 1).otherwise(F.col("before") + F.col("turn"))
    placed = rows.withColumn("turn", turn).join(heights, [*same, "entry_date"]).withColumn("level", level)
    on_level = Window.partitionBy(*same, "level").orderBy("entry_date", "reversal")
    partner = F.lag(F.when(~F.col("reversal"), F.struct("entry_id", "entry_date"))).over(on_level)
    near = (F.col("level") > 0) & (F.datediff("entry_date", "partner.entry_date") <= days)
    return placed.withColumn("partner", partner).where("reversal").select(
        "entry_id", "entry_date", "mgmt_code", "amount",
        F.when(near, F.col("partner.entry_id")).alias("original_id"), F.when(near, F.col("partner.entry_date")).alias("original_date"))


def dated_rule_spend(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each project's expense of the year by the rule in force on the expense's own day.

    The rule tables' first days are spread over the days they hold, at most one row per day of the year, so days
    find their table by an equal join. Expense is summed per table and cost centre before projects and rules come in.
    """
    config = config or JobConfig()
    versions = read_rule_versions(spark, base_dir).select("valid_from", "project", F.coalesce("rule", F.lit(config.default_rule)).alias("rule")).distinct()
    first, last = (F.make_date(F.lit(config.year), F.lit(m), F.lit(d)) for m, d in ((1, 1), (12, 31)))
    next_one = F.lead("valid_from").over(Window.orderBy("valid_from"))  # one row per delivery
    held = versions.select("valid_from").distinct().select(
        "valid_from", F.greatest("valid_from", first).alias("start"), F.least(F.date_sub(next_one, 1), last).alias("end"))
    in_force = held.where("start <= end").select("valid_from", F.explode(F.sequence("start", "end")).alias("entry_date"))
    projects = leaf_cost_centers(read_table(spark, base_dir, "cost_centers"), config).where("project is not null").select("cc", "project").distinct()
    daily = ledger.daily_expenses(read_table(spark, base_dir, "ledger_entries"), config).where("cc is not null")

    def summed(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        return rows.groupBy(*keys).agg(money_sum_or_zero(F.col("amount")).alias("amount"), F.min(start).alias("first_day"), F.max(end).alias("last_day"))

    spent = summed(daily.join(in_force, "entry_date", "left"), ["valid_from", "cc"], "entry_date", "entry_date")
    ruled = spent.join(projects, "cc").join(versions, ["valid_from", "project"], "left").withColumn("rule", F.coalesce("rule", F.lit(config.default_rule)))
    return summed(ruled, ["project", "rule"], "first_day", "last_day")


def spend_at_every_level(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Expense of the month and to date for every node of the hierarchy, however deep: a code and all its prefixes
    that end before a dot. A label is shown where the cost centres have exactly this code."""
    spent = spend_by_cost_center(spark, base_dir, month, config)
    parts = F.split("cc", "[.]")
    levels = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(F.array_join(F.slice(parts, 1, n), ".").alias("node"), n.alias("level")))
    nodes = spent.select(F.inline(levels), "spent_month", "spent_ytd").groupBy("node", "level").agg(
        *(money_sum_or_zero(F.col(c)).alias(c) for c in ("spent_month", "spent_ytd")))
    labels = read_table(spark, base_dir, "cost_centers").groupBy(F.col("code").alias("node")).agg(F.min("label").alias("label"))
    return nodes.join(labels, "node", "left").select("node", "level", "label", "spent_month", "spent_ytd")


def spend_outliers(spark: SparkSession, base_dir: str, config: JobConfig | None = None, spreads: float = 4.5) -> DataFrame:
    """Every month's expense of a cost centre, and whether it lies far from the centre's usual level.

    The limits are ``spreads`` median distances around the median, which one huge month cannot move. They are
    compared as decimals: half cents are exact, so a value on a limit is no outlier.
    """
    per_cc = Window.partitionBy("cc")
    median = lambda c: F.median(c).over(per_cc)
    rows = monthly_spend_series(spark, base_dir, config).select("cc", "month", "spent")
    rows = rows.withColumn("middle", median(F.col("spent")).cast("decimal(20,3)"))
    rows = rows.withColumn("distance", F.abs(F.col("spent") - F.col("middle")))
    width = median(F.col("distance")).cast("decimal(21,4)") * F.lit(spreads).cast("decimal(6,2)")
    rows = rows.withColumn("width", width).withColumns({"low": F.col("middle") - F.col("width"), "high": F.col("middle") + F.col("width")})
    return rows.select(
        "cc", "month", "spent", F.col("low").cast("double").alias("low"), F.col("high").cast("double").alias("high"),
        (F.col("distance") > F.col("width")).alias("outlier"))

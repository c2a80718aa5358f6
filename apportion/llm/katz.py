"""Katz backoff language model over word pairs, counted and evaluated in partitioned tables.

Counts live in tables of packed rows: every row holds the sorted keys of one part of the key
space and their counts. The ``MODELLED`` most frequent training words are predicted from the
word before them; all other words share one class, and a word's own count decides its share of
the class. Pair counts get Good-Turing discounts, and each history's backoff weight is what
makes its distribution sum to one. To score, every document's pairs and rare words are sent to
the part that holds their counts, and only sums per document come back. The few pairs that make up
much of any text are scored where the document is read, so no part gets more than its share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.session import run_folder

from .batches import slices, texts_of

MODELLED = 65_534  # ids 1 to 65,534
RARE, START = 0, 65_535
END = b"\n"  # no word is blank, so this can stand for the end of a text
FLUSH_TOKENS = 1_000_000
SCORED_TOKENS = 500_000  # in a group of documents; smaller groups take less memory
TOKENS_PER_PART = 2_000_000
FREQUENT_PAIRS = 1 << 18  # pairs with at least this fraction of all tokens are known to every task
KEPT_COUNT = 5  # Good-Turing leaves counts above this as they are
HASHED = 1 << 63
PACKED = "part int, keys binary, counts binary"


def _powers(count: int, kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64; a task computes them once."""
    if len(kept.get("up", ())) < count:
        base = 0x9E3779B97F4A7C15
        for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
            factors = np.full(count + 1, factor, np.uint64)
            factors[0] = 1
            kept[name] = np.cumprod(factors)
    return kept["up"], kept["down"]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, wherever it stands: 63 bits below a set bit, which tells hashes from ids."""
    up, down = _powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    value = (sums[ends] - sums[starts]) * down[starts]
    value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ value >> np.uint64(32) | np.uint64(HASHED)


def _hash(word: bytes) -> int:
    return int(_hash_spans(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0])


END_HASH = _hash(END)
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
PIECE = 1_000_000  # bytes that are hashed at once; only a longer word takes more


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end with a blank."""
    start = 0
    while len(text) - start > PIECE:
        cut = max(text.rfind(blank, start, start + PIECE) for blank in (b" ", b"\n", b"\t", b"\r"))
        if cut < start:
            found = np.flatnonzero(BLANK[np.frombuffer(text, np.uint8, offset=start)])
            cut = start + int(found[0]) if len(found) else len(text) - 1
        yield text[start : cut + 1]
        start = cut + 1
    yield text[start:]


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and how many each text has."""
    data = LOWER[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(BLANK[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    stops = np.cumsum([len(t) + 1 for t in texts])
    return _hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, stops, "right"), prepend=0)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """(part, positions of its keys in ascending order of the keys)."""
    part = _part(keys, parts)
    order = np.lexsort((keys, part))
    used, starts = np.unique(part[order], return_index=True)
    return zip(used.tolist(), np.split(order, starts[1:]))


def _token_batches(batches: Iterable[pa.RecordBatch], most: int = FLUSH_TOKENS) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """(hash of each token, tokens per text, (batch, row) of each text), about ``most`` tokens at a time."""
    values, lengths, rows, total = [], [], [], 0
    for batch in batches:
        texts = texts_of(batch.column("text"))
        for start, stop in slices(texts, PIECE):
            if stop - start > 1 or len(texts[start]) <= PIECE:
                words, counts = _words(texts[start:stop])
            else:
                words = np.concatenate([_words([piece])[0] for piece in _pieces(texts[start])])
                counts = np.array([len(words)])
            values.append(np.insert(words, np.cumsum(counts), np.uint64(END_HASH)))
            lengths.append(counts + 1)
            rows += [(batch, row) for row in range(start, stop)]
            total += len(values[-1])
            if total >= most:
                yield np.concatenate(values), np.concatenate(lengths), rows
                values, lengths, rows, total = [], [], [], 0
    if rows:
        yield np.concatenate(values), np.concatenate(lengths), rows


def _merged(spark: SparkSession, counted: DataFrame, dtype: type, path: str) -> DataFrame:
    """Sum the packed counts of each part and write them as a table with one row per part."""

    def merge(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, dtype) for x in table["keys"].to_pylist()])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()])
        unique, place = np.unique(keys, return_inverse=True)
        summed = np.bincount(place, weights=counts).astype(np.int64)
        return pa.table({"part": table["part"][:1], "keys": pa.array([unique.tobytes()]), "counts": pa.array([summed.tobytes()])})

    counted.groupBy("part").applyInArrow(merge, PACKED).write.parquet(path)
    return spark.read.schema(PACKED).parquet(path)


@dataclass(frozen=True)
class KatzModel:
    """Tables of word and pair counts, and per-id arrays of at most 65,536 entries."""

    words: DataFrame
    pairs: DataFrame
    parts: int
    tokens: int
    types: int
    hashes: np.ndarray  # of the modelled words, sorted
    ids: np.ndarray  # in the order of hashes
    counts: np.ndarray  # by id; the rare class is id 0
    unigram: np.ndarray
    history: np.ndarray  # tokens after each id, plus what an undiscounted history sets aside
    backoff: np.ndarray
    discount: np.ndarray  # by count, up to KEPT_COUNT
    frequent: np.ndarray  # keys of the most frequent pairs, sorted
    frequent_scores: np.ndarray  # and their log10 probabilities

    def ids_of(self, values: np.ndarray) -> np.ndarray:
        """Ids of hashed words, RARE for those outside the modelled ones."""
        at = _places(values, self.hashes)
        return np.where(at >= 0, self.ids[at], RARE) if len(self.ids) else np.full(len(values), RARE)

    def id_of(self, word: bytes) -> int:
        return int(self.ids_of(np.array([_hash(word)], np.uint64))[0])


def good_turing(times: np.ndarray) -> np.ndarray:
    """Discount factor of counts 0 to KEPT_COUNT from the numbers ``times[r]`` of pairs seen r times.

    Where the numbers are too irregular for a factor between 0 and 1, half an occurrence is taken off.
    """
    r = np.arange(KEPT_COUNT + 1, dtype=float)
    result = np.ones(KEPT_COUNT + 1)
    with np.errstate(all="ignore"):
        common = (KEPT_COUNT + 1) * times[KEPT_COUNT + 1] / times[1]
        result[1:] = ((r[1:] + 1) * times[2 : KEPT_COUNT + 2] / times[1 : KEPT_COUNT + 1] / r[1:] - common) / (1 - common)
    fallback = 1 - 0.5 / np.maximum(r, 1)
    return np.where((result > 0) & (result < 1), result, fallback)


def fit_katz(
    spark: SparkSession, documents: DataFrame, tokens_per_part: int = TOKENS_PER_PART, frequent_pairs: int = FREQUENT_PAIRS,
) -> KatzModel:
    """Count every text of ``documents`` (null: only its end) and derive the model.

    Pairs that hold at least one in ``frequent_pairs`` tokens, of which there are at most as many,
    become part of the model itself.
    """
    folder = run_folder(spark, "katz")
    texts = documents.select("text")
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + characters // (6 * tokens_per_part)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, _, _ in _token_batches(batches):
            yield from _packed(*np.unique(values, return_counts=True), parts)

    words = _merged(spark, texts.mapInArrow(count_words, PACKED), np.uint64, f"{folder}/words")

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _unpacked(batches, np.uint64):
            top = np.lexsort((keys, -counts))[:MODELLED]
            yield pa.RecordBatch.from_arrays([pa.array(keys[top].view(np.int64)), pa.array(counts[top])], names=["word", "n"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, counts in _unpacked(batches, np.uint64):
            yield pa.RecordBatch.from_arrays([pa.array([int(counts.sum())]), pa.array([len(counts)])], names=["n", "types"])

    total = words.mapInArrow(totals, "n long, types long").agg(F.sum("n"), F.sum("types")).first()
    tokens, types = total[0] or 0, total[1] or 0
    top = words.mapInArrow(frequent, "word long, n long").orderBy(F.desc("n"), "word").limit(MODELLED).toArrow()
    hashes = top["word"].to_numpy().astype(np.int64).view(np.uint64)
    counts = np.zeros(START + 1, np.int64)
    counts[1 : len(hashes) + 1] = top["n"].to_numpy()
    counts[RARE] = tokens - counts.sum()
    order = np.argsort(hashes)
    unigram = (counts + (np.arange(START + 1) == RARE)) / (tokens + 1)
    empty = np.zeros(0)
    model = KatzModel(words, words, parts, tokens, types, hashes[order], order + 1, counts, unigram, *[empty] * 5)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, lengths, _ in _token_batches(batches):
            yield from _packed(*np.unique(_pairs(model_ids.ids_of(values), lengths), return_counts=True), parts)

    model_ids = _Ids(model)
    pairs = _merged(spark, texts.mapInArrow(count_pairs, PACKED), np.uint32, f"{folder}/pairs")

    def seen_times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, n in _unpacked(batches, np.uint32):
            small = np.bincount(n[n <= KEPT_COUNT + 1], minlength=KEPT_COUNT + 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(KEPT_COUNT + 2)), pa.array(small)], names=["r", "n"])

    times = np.zeros(KEPT_COUNT + 2)
    for row in pairs.mapInArrow(seen_times, "r long, n long").groupBy("r").agg(F.sum("n").alias("n")).collect():
        times[row.r] = row.n
    discount = good_turing(times)

    def histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _unpacked(batches, np.uint32):
            before, word = keys >> 16, keys & 0xFFFF
            sums = [np.bincount(before, weights=x) for x in (n, _discounted(n, discount), unigram[word])]
            used = np.flatnonzero(sums[0])
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(s[used]) for s in sums)], names=["h", "n", "kept", "seen"])

    sums = np.zeros((3, START + 1))
    by_history = pairs.mapInArrow(histories, "h long, n double, kept double, seen double").groupBy("h").sum("n", "kept", "seen").toArrow()
    sums[:, by_history.column(0).to_numpy().astype(np.int64)] = [by_history.column(i).to_numpy() for i in (1, 2, 3)]
    history = sums[0] + (sums[0] - sums[1] < 1e-6)  # one occurrence is set aside where no discount left any
    left = np.maximum(1 - sums[2], 1e-12)
    backoff = np.where(sums[0] > 0, (1 - sums[1] / history) / left, 1.0)

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _unpacked(batches, np.uint32):
            most = n * frequent_pairs >= tokens
            yield pa.RecordBatch.from_arrays([pa.array(keys[most].astype(np.int64)), pa.array(n[most])], names=["pair", "n"])

    found = pairs.mapInArrow(often, "pair long, n long").toArrow().sort_by("pair")
    frequent, n = found["pair"].to_numpy().astype(np.uint32), found["n"].to_numpy()
    scores = np.log10(_discounted(n, discount) / history[frequent >> 16])
    return KatzModel(words, pairs, parts, tokens, types, model.hashes, model.ids, counts, unigram, history, backoff, discount, frequent, scores)


def _discounted(n: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return n * np.where(n <= KEPT_COUNT, discount[np.minimum(n, KEPT_COUNT)], 1.0)


class _Ids:
    """The part of a model that tasks need to number words."""

    def __init__(self, model: KatzModel):
        self.hashes, self.ids = model.hashes, model.ids

    ids_of = KatzModel.ids_of


def _pairs(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it; a text begins after START."""
    before = np.concatenate([[START], ids[:-1]]).astype(np.uint32)
    before[np.cumsum(lengths) - lengths] = START
    return before << 16 | ids.astype(np.uint32)


def _packed(keys: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    rows = [(p, keys[at].tobytes(), counts[at].astype(np.int64).tobytes()) for p, at in _by_part(keys, parts)]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows])],
        names=["part", "keys", "counts"])


def _unpacked(batches: Iterable[pa.RecordBatch], dtype: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
            yield np.frombuffer(keys, dtype), np.frombuffer(counts, np.int64)


def _places(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted table, -1 where the table lacks it."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _found(keys: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count of each key, 0 where the table lacks it."""
    at = _places(keys, table)
    return np.where(at >= 0, counts[at], 0) if len(table) else np.zeros(len(keys), np.int64)


DOCUMENTS = "ids array<long>, n_tokens array<long>, n_known array<long>, base array<double>, own array<double>"


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``documents``.

    ``base_score`` is the text's log10 probability with add-one smoothed single words, ``score`` that of
    the Katz model. A null text has only its end. Repeated rows get a row each.

    Documents are taken in groups of about SCORED_TOKENS tokens. Each part of the tables gets those of a
    group's pairs and rare words that it counts, and returns sums for the documents that have any. A group
    is named by its place in the input, so ``documents`` should come from files, which a task that runs
    again reads in the same order.
    """
    parts, small = model.parts, _Ids(model)
    counts, unigram, history, backoff, discount = model.counts, model.unigram, model.history, model.backoff, model.discount
    frequent, frequent_scores = model.frequent, model.frequent_scores
    rare_total = counts[RARE] + model.types - np.count_nonzero(counts[1:]) + 1

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (values, lengths, rows) in enumerate(_token_batches(batches, SCORED_TOKENS)):
            ids = small.ids_of(values).astype(np.int64)
            rare, starts = ids == RARE, np.cumsum(lengths) - lengths
            text = np.repeat(np.arange(len(lengths)), lengths).astype(np.uint32)
            known = np.add.reduceat((~rare).astype(np.int64), starts)
            base = np.add.reduceat(np.where(rare, 0.0, np.log10(counts[ids] + 1)), starts)
            pairs, words = _pairs(ids, lengths), values[rare]
            place = _places(pairs, frequent)
            own = np.add.reduceat(np.where(place >= 0, frequent_scores[place], 0.0) if len(frequent) else np.zeros(len(pairs)), starts)
            whole = [[batch.column("doc_id")[row].as_py() for batch, row in rows], lengths, known, base, own]
            pairs, pair_texts, word_texts = pairs[place < 0], text[place < 0], text[rare]
            by_pair, by_word = dict(_by_part(pairs, parts)), dict(_by_part(words, parts))
            none = np.zeros(0, np.int64)
            for p in sorted({number % parts, *by_pair, *by_word}):
                a, b = by_pair.get(p, none), by_word.get(p, none)
                arrays = [pa.array([x.tobytes()]) for x in (pairs[a], pair_texts[a], words[b], word_texts[b])]
                # One part also takes along what is known of the documents themselves.
                lists = [pa.array([x if p == number % parts else None], kind) for x, kind in zip(whole, kinds)]
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), pa.array([first + number]), *arrays, *lists], names=names)

    names = ["part", "batch", "pairs", "pair_texts", "words", "word_texts", "ids", "n_tokens", "n_known", "base", "own"]
    kinds = [pa.list_(pa.int64())] * 3 + [pa.list_(pa.float64())] * 2

    def evaluate(posts: pa.Table, tables: pa.Table) -> pa.Table:
        """Per posted group, the sums over one part's pairs and rare words for each document that has any."""
        pair_keys = pair_counts = word_keys = word_counts = np.zeros(0, np.uint64)
        for kind, keys, n in zip(*(tables[c].to_pylist() for c in ("kind", "keys", "counts"))):
            if kind == "pairs":
                pair_keys, pair_counts = np.frombuffer(keys, np.uint32), np.frombuffer(n, np.int64)
            else:
                word_keys, word_counts = np.frombuffer(keys, np.uint64), np.frombuffer(n, np.int64)
        sums = []
        for post in posts.select(names[2:6]).to_batches(max_chunksize=1):
            pairs, pair_texts, words, word_texts = (np.frombuffer(column[0].as_py(), kind) for column, kind in zip(
                post.columns, (np.uint32, np.uint32, np.uint64, np.uint32)))
            n, before = _found(pairs, pair_keys, pair_counts), pairs >> 16
            seen = _discounted(n, discount) / np.maximum(history[before], 1)
            chance = np.where(n > 0, seen, np.maximum(backoff[before] * unigram[pairs & 0xFFFF], 1e-300))
            n = _found(words, word_keys, word_counts)
            texts, place = np.unique(np.concatenate([pair_texts, word_texts]), return_inverse=True)
            of_words = place[len(pairs) :]
            score = np.bincount(place, np.concatenate([np.log10(chance), np.log10((n + 1) / rare_total)]), len(texts))
            found = (np.bincount(of_words, x, len(texts)) for x in (n > 0, np.log10(n + 1.0)))
            sums.append([texts.tobytes(), *(x.astype(np.float64).tobytes() for x in (*found, score))])
        columns = [pa.array([s[i] for s in sums], pa.binary()) for i in range(4)]
        return pa.table([posts["batch"], *columns, *(posts[n] for n in names[6:])], names=["batch", "texts", "known_sum", "base_sum", "score_sum", *names[6:]])

    def total(table: pa.Table) -> pa.Table:
        """The documents of one group with the sums of all parts."""
        whole = table.filter(pc.is_valid(table["ids"])).select(names[6:]).to_batches()[0]
        ids, lengths, *start = (column[0].values for column in whole.columns)
        known, base, score = (column.to_numpy().astype(np.float64) for column in start)
        for texts, *found in zip(*(table[c].to_pylist() for c in ("texts", "known_sum", "base_sum", "score_sum"))):
            at = np.frombuffer(texts, np.uint32)
            for result, part in zip((known, base, score), found):
                result[at] += np.frombuffer(part, np.float64)
        return pa.table({"doc_id": ids, "n_tokens": lengths, "n_known": known.astype(np.int64), "base_score": base, "score": score})

    tables = model.words.withColumn("kind", F.lit("words")).union(model.pairs.withColumn("kind", F.lit("pairs")))
    posted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        post, f"part int, batch long, pairs binary, pair_texts binary, words binary, word_texts binary, {DOCUMENTS}")
    summed = posted.groupBy("part").cogroup(tables.groupBy("part")).applyInArrow(
        evaluate, f"batch long, texts binary, known_sum binary, base_sum binary, score_sum binary, {DOCUMENTS}")
    scored = summed.groupBy("batch").applyInArrow(total, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    base = F.col("base_score") - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))
    return scored.select("doc_id", "n_tokens", "n_known", tokens, base.alias("base_score"), "score")

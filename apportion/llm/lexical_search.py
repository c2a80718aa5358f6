"""Ranked search for terms, with an index in shards and Block-Max MaxScore.

``build_index`` writes one row per shard of documents: for every term a list of postings
(document, occurrences) in packed blocks, and for every block the most occurrences and the shortest
document in it, which bound any score in the block. ``search`` runs every query over every shard.
The sum of list bounds tells which lists are essential: a document found in none of them cannot
reach the results. Documents of the essential lists are then looked up in the others, where block
bounds reject most of them before a block is unpacked. The best of each task are merged by Spark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.session import run_folder

from .batches import texts_of

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SHARD_BYTES = 5_000_000  # of text; a longer text is a shard of its own
BLOCK = 128  # postings
QUERIES_AT_ONCE = 2_000
SHARD = (
    "ids array<long>, lengths binary, n_documents long, n_terms long, terms array<binary>, holding binary, "
    "first binary, most binary, shortest binary, widths binary, packed binary"
)


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return TERM.findall(text.lower())


def _pack(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of non-negative integers, with as many bytes each as the largest of a block needs, and these widths."""
    sizes = np.diff(np.append(starts, len(values)))
    largest = np.maximum.reduceat(values, starts)
    widths = 1 + (largest > 0xFF) + 2 * (largest > 0xFFFF)
    places = np.concatenate([[0], np.cumsum(sizes * widths)])
    packed = np.zeros(places[-1], np.uint8)
    width = np.repeat(widths, sizes)
    at = np.repeat(places[:-1], sizes) + (np.arange(len(values)) - np.repeat(starts, sizes)) * width
    for byte in range(4):
        used = width > byte
        packed[at[used] + byte] = values[used] >> (8 * byte) & 0xFF
    return packed, widths


def _block_starts(holding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block of each list, given the lists' lengths, and first posting of each block, both with their ends."""
    blocks = -(-holding // BLOCK)
    list_starts = np.concatenate([[0], np.cumsum(blocks)])
    within = np.arange(list_starts[-1]) - np.repeat(list_starts[:-1], blocks)
    return list_starts, np.append(np.repeat(np.cumsum(holding) - holding, blocks) + within * BLOCK, holding.sum())


def _unpacked(packed: np.ndarray, width: int) -> np.ndarray:
    return packed.view({1: np.uint8, 2: np.uint16, 4: np.uint32}[width]).astype(np.int64)


def _shard(documents: list[tuple[int | None, list[int]]], terms: list[bytes]) -> pa.RecordBatch:
    """Index row of documents (id, numbers of its terms). They are put in the order of their ids, null last."""
    documents = sorted(documents, key=lambda d: (d[0] is None, d[0]))
    lengths = np.array([len(words) for _, words in documents], np.int64)
    document = np.repeat(np.arange(len(documents)), lengths)
    number = np.concatenate([np.array(words, np.int64) for _, words in documents])
    keys, counts = np.unique(number << 32 | document, return_counts=True)
    number, document = keys >> 32, keys & 0xFFFFFFFF
    holding = np.bincount(number, minlength=len(terms))
    arrays = {"lengths": lengths, "holding": holding}
    if len(keys):
        blocks = _block_starts(holding)[1]
        first = document[blocks[:-1]]
        # Documents and occurrences of a block are packed apart, all documents first.
        packed, widths = zip(_pack(document - np.repeat(first, np.diff(blocks)), blocks[:-1]), _pack(counts, blocks[:-1]))
        arrays |= {"first": first, "most": np.maximum.reduceat(counts, blocks[:-1]), "shortest": np.minimum.reduceat(lengths[document], blocks[:-1]),
                   "widths": np.concatenate(widths)}
        whole = np.concatenate(packed).tobytes()
    else:
        arrays |= dict.fromkeys(("first", "most", "shortest", "widths"), np.zeros(0, np.int64))
        whole = b""
    values = {"ids": [d for d, _ in documents], "n_documents": int((lengths > 0).sum()), "n_terms": int(lengths.sum()), "terms": terms, "packed": whole}
    values |= {name: array.astype(np.uint8 if name == "widths" else np.uint32).tobytes() for name, array in arrays.items()}
    kinds = {"ids": pa.list_(pa.int64()), "terms": pa.list_(pa.binary()), "n_documents": pa.int64(), "n_terms": pa.int64()}
    names = [field.split()[0] for field in SHARD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([values[n]], kinds.get(n, pa.binary())) for n in names], names=names)


def build_index(spark: SparkSession, documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index of every row of ``documents`` (doc_id, text), written to the shared folder.

    A null text has no terms. Rows with equal ids are indexed each for itself.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
                if held and size + len(text) > shard_bytes:
                    yield _shard(held, list(numbers))
                    numbers, held, size = {}, [], 0
                held.append((doc_id, np.array([numbers.setdefault(t, len(numbers)) for t in terms_of(text)], np.int32)))
                size += len(text)
        if held:
            yield _shard(held, list(numbers))

    folder = run_folder(spark, "lexical-index")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, SHARD).write.parquet(folder)
    return spark.read.schema(SHARD).parquet(folder)


def weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _strength(times: np.ndarray, lengths: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """What each unit of weight adds to a document's score; it grows with ``times`` and falls with ``lengths``."""
    norm = 10 + 90 * lengths * documents // max(all_terms, 1)
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


class _Shard:
    """One index row, ready for look-ups."""

    def __init__(self, row: dict, documents: int, all_terms: int):
        get = lambda name, kind=np.uint32: np.frombuffer(row[name].as_py(), kind).astype(np.int64)
        self.ids, self.lengths, self.first, self.widths = row["ids"].values, get("lengths"), get("first"), get("widths", np.uint8)
        self.list_starts, blocks = _block_starts(get("holding"))
        self.places = np.concatenate([[0], np.cumsum(np.tile(np.diff(blocks), 2) * self.widths)])
        self.packed = np.frombuffer(row["packed"].as_py(), np.uint8)
        self.totals = documents, all_terms
        self.bounds = _strength(get("most"), get("shortest"), *self.totals)

    def blocks(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of these blocks and the strength of the term in each."""
        documents, times, count = [], [], len(self.first)
        for b in wanted.tolist():
            for kind, out in ((b, documents), (b + count, times)):
                out.append(_unpacked(self.packed[self.places[kind] : self.places[kind + 1]], int(self.widths[kind])))
            documents[-1] += self.first[b]
        documents, times = np.concatenate(documents), np.concatenate(times)
        return documents, _strength(times, self.lengths[documents], *self.totals)

    def best(self, lists: list[tuple[int, int]], most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a query (list, weight) that may be among the ``most`` best and score ``least`` or more."""
        ranges = [np.arange(self.list_starts[l], self.list_starts[l + 1]) for l, _ in lists]
        bounds = [w * int(self.bounds[r].max()) for r, (_, w) in zip(ranges, lists)]
        order = sorted(range(len(lists)), key=bounds.__getitem__, reverse=True)
        scores = np.zeros(len(self.lengths), np.int64)
        left = sum(bounds)
        for place, number in enumerate(order):
            if left < least:  # the lists from here on are not essential
                break
            documents, strength = self.blocks(ranges[number])
            scores[documents] += lists[number][1] * strength
            left -= bounds[number]
            if place < 3 and len(documents) >= most:  # what they have so far is a bound for the last result
                least = max(least, int(np.partition(scores[documents], -most)[-most]))
        else:
            place = len(order)
        found = np.flatnonzero(scores)
        for number in order[place:]:
            found = found[scores[found] + left >= least]
            left -= bounds[number]
            blocks, weight_ = ranges[number], lists[number][1]
            at = blocks[np.maximum(np.searchsorted(self.first[blocks], found, "right") - 1, 0)]
            hopeful = scores[found] + weight_ * self.bounds[at] + left >= least
            # Where even the block's bound does not help, the document is out.
            found, at = found[hopeful], at[hopeful]
            if len(found):
                documents, strength = self.blocks(np.unique(at))
                place_ = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
                scores[found] += np.where(documents[place_] == found, weight_ * strength[place_], 0)
        found = found[scores[found] >= max(least, 1)]
        return found, scores[found]


def search(spark: SparkSession, index: DataFrame, queries: DataFrame, most: int = 10, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): for every row of ``queries`` (item_id, text) its ``most`` best documents.

    Only scores above 0 count; equal scores go by doc_id, null last. Repeated queries with one id are answered
    once, and different texts with one id as one query of all their terms. A query without terms has no result.
    Queries are taken in blocks of about ``at_once``, each a pass over the index whose results are written.
    """
    totals = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    documents, all_terms = (int(n or 0) for n in totals)
    blocks = 1 + queries.count() // at_once
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    folder = run_folder(spark, "lexical-search")
    kind = queries.schema["item_id"].dataType.simpleString()
    for number in range(blocks):
        items: dict = {}
        for item in queries.where(block == number).select("item_id", "text").toLocalIterator():
            items.setdefault(item.item_id, set()).update(terms_of((item.text or "").encode()))
        _search_block(index, list(items.values()), documents, all_terms, most).write.parquet(f"{folder}/found-{number}")
        names = spark.createDataFrame(list(enumerate(items)), f"item int, item_id {kind}")
        names.write.parquet(f"{folder}/items-{number}")
    result = None
    for number in range(blocks):
        found = spark.read.schema("item int, doc_id long, score long").parquet(f"{folder}/found-{number}")
        named = found.join(spark.read.schema(f"item int, item_id {kind}").parquet(f"{folder}/items-{number}"), "item")
        result = named if result is None else result.union(named)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search_block(index: DataFrame, items: list[set[bytes]], documents: int, all_terms: int, most: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for each of these sets of terms."""
    terms = sorted(set().union(*items))
    numbers = {term: i for i, term in enumerate(terms)}
    wanted = [[numbers[t] for t in sorted(item)] for item in items]

    def places(row: dict) -> np.ndarray:
        """List of each term in a shard, -1 where it has none."""
        found = pc.index_in(pa.array(terms, pa.binary()), value_set=row["terms"].values)
        return pc.fill_null(found, -1).to_numpy(zero_copy_only=False)

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for row in _rows(batches):
            at = places(row)
            total[at >= 0] += np.frombuffer(row["holding"].as_py(), np.uint32)[at[at >= 0]]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    weights = np.zeros(len(terms), np.int64)
    counted = index.select("terms", "holding").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for term, n in counted.collect():
        weights[term] = weight(documents, n)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        null = np.iinfo(np.int64).max
        for row in _rows(batches):
            shard, at = _Shard(row, documents, all_terms), places(row)
            ids = pc.fill_null(shard.ids, null).to_numpy(zero_copy_only=False)
            for item, numbers_ in enumerate(wanted):
                lists = [(int(at[n]), int(weights[n])) for n in numbers_ if at[n] >= 0 and weights[n] > 0]
                if lists:
                    ids_, scores = best[item]
                    found, new = shard.best(lists, most, int(scores[-1]) if len(scores) == most else 1)
                    ids_, scores = np.concatenate([ids_, ids[found]]), np.concatenate([scores, new])
                    order = np.lexsort((ids_, -scores))[:most]
                    best[item] = ids_[order], scores[order]
        item = np.repeat(np.arange(len(best), dtype=np.int32), np.array([len(i) for i, _ in best], np.int64))
        ids_, scores = (np.concatenate([b[k] for b in best] or [np.zeros(0, np.int64)]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids_, mask=ids_ == null), pa.array(scores)], names=["item", "doc_id", "score"])

    return index.mapInArrow(find, "item int, doc_id long, score long")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}

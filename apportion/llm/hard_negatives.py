"""Hard negatives of anchor vectors, found through an R-tree packed by sort-tile-recursive order.

Vectors are dealt to ranges by label, first component and id, and each range is tiled by the next
components into boxes of up to ``LEAF`` vectors. The bounds of a box give an interval for every
component's product with an anchor, and so for the whole inner product. A queue takes the most
promising box first; a box is skipped for an anchor when its interval lies outside the wanted scores
or strictly below the last result so far. Anchors are searched in blocks against all vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.session import run_folder

LEAF = 256
VECTORS_PER_TREE = 32_768
ANCHORS_AT_ONCE = 20_000
TREE = "ids binary, labels binary, width int, vectors binary, leaves binary, lows binary, highs binary"
FOUND = "query int, id long, score long"
NO_ID = np.iinfo(np.int64).max


def usable(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) that have all three and only finite components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)


def _arrays(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-numbered vectors of distinct rows; shorter vectors end in zeros."""
    ids, labels = (table[name].to_numpy().astype(np.int64) for name in ("id", "label"))
    lists = table["vector"].combine_chunks()
    flat, lengths = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64), lists.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(ids), int(lengths.max(initial=1))))
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(flat * scale)
    if len(np.unique(ids)) < len(ids):
        _, first = np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)
        ids, labels, vectors = ids[first], labels[first], vectors[first]
    return ids, labels, vectors


def _tiles(labels: np.ndarray, vectors: np.ndarray, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows and starts of the tiles: slabs by label and second component, cut by the third."""
    second, third = (vectors[:, min(k, vectors.shape[1] - 1)] for k in (1, 2))
    order = np.lexsort((second, labels))
    slab = leaf * int(np.ceil(np.sqrt(len(order) / leaf)))
    parts, starts = [], []
    for start in range(0, len(order), slab):
        part = order[start : start + slab]
        parts.append(part[np.lexsort((third[part], labels[part]))])
        starts += range(start, start + len(part), leaf)
    return np.concatenate(parts), np.array(starts, np.int64)


def pack_tree(spark: SparkSession, rows: DataFrame, scale: float = 1.0, per_tree: int = VECTORS_PER_TREE, leaf: int = LEAF) -> DataFrame:
    """Packed subtrees of the usable ``rows`` (id, label, vector), written to the shared folder.

    Components are multiplied by ``scale`` and rounded down, which keeps scores exact. Rows that repeat
    another one in all three columns count once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        ids, labels, vectors = _arrays(table, scale)
        order, starts = _tiles(labels, vectors, leaf)
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        if np.abs(vectors).max() < 1 << 24:
            vectors = vectors.astype(np.float32)  # whole numbers up to here are exact
        boxed = np.column_stack([labels, vectors.astype(np.float64)])
        lows, highs = np.minimum.reduceat(boxed, starts), np.maximum.reduceat(boxed, starts)
        values = [ids.tobytes(), labels.tobytes(), vectors.shape[1], vectors.tobytes(), starts.tobytes(), lows.tobytes(), highs.tobytes()]
        kinds = [pa.int32() if k == 2 else pa.binary() for k in range(7)]
        yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)], names=[f.split()[0] for f in TREE.split(", ")])

    rows = usable(rows)
    parts = 1 + rows.count() // per_tree
    folder = run_folder(spark, "vector-tree")
    dealt = rows.withColumn("first", F.get("vector", F.lit(0))).repartitionByRange(parts, "label", "first", "id").drop("first")
    dealt.mapInArrow(pack, TREE).write.parquet(folder)
    return spark.read.schema(TREE).parquet(folder)


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` highest scores of each query, equal ones by id."""
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    place = np.arange(len(queries)) - np.searchsorted(queries, queries)
    kept = order[place < most]
    return queries[place < most], ids[kept], scores[kept]


class _Wanted:
    """Queries of one block: anchors, the scores each query accepts and the best results so far."""

    def __init__(self, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], of: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int):
        self.ids, self.labels, self.vectors = anchors
        self.of, self.low, self.high, self.same, self.most = of, low, high, same, most
        self.found = (np.zeros((len(of), most), np.int64) + NO_ID, np.full((len(of), most), -np.inf))

    def widened(self, width: int) -> np.ndarray:
        """The anchors' vectors with zeros or without their last components, to fit a tree of this width."""
        result = np.zeros((len(self.vectors), width))
        result[:, : min(width, self.vectors.shape[1])] = self.vectors[:, :width]
        return result

    def search(self, tree: dict) -> None:
        """Improve the results by the vectors of one subtree."""
        width, starts = tree["width"], np.frombuffer(tree["leaves"], np.int64)
        ids, labels = (np.frombuffer(tree[name], np.int64) for name in ("ids", "labels"))
        vectors = np.frombuffer(tree["vectors"], np.float32 if len(tree["vectors"]) == 4 * width * len(ids) else np.float64).reshape(-1, width)
        lows, highs = (np.frombuffer(tree[name], np.float64).reshape(-1, width + 1) for name in ("lows", "highs"))
        anchors = self.widened(width)
        positive, negative = np.maximum(anchors, 0), np.minimum(anchors, 0)
        top = (positive @ highs[:, 1:].T + negative @ lows[:, 1:].T)[self.of]
        bottom = (positive @ lows[:, 1:].T + negative @ highs[:, 1:].T)[self.of]
        own = self.labels[self.of][:, None]
        inside = (lows[:, 0] <= own) & (own <= highs[:, 0]) if self.same else (lows[:, 0] != own) | (own != highs[:, 0])
        open_ = inside & (top >= self.low[:, None]) & (bottom <= self.high[:, None])
        exact = np.float32 if np.abs(anchors).max(initial=0) * max(np.abs(lows).max(), np.abs(highs).max()) * width < 1 << 24 else np.float64
        anchors = anchors.astype(exact)
        queue = [(-best, leaf) for leaf, best in enumerate(np.where(open_, top, -np.inf).max(axis=0, initial=-np.inf).tolist()) if best > -np.inf]
        heapq.heapify(queue)
        last = self.found[1][:, -1]  # a view: it rises as results are found
        while queue:
            best, leaf = heapq.heappop(queue)
            if -best < last.min():
                break
            active = np.flatnonzero(open_[:, leaf] & (top[:, leaf] >= last))
            if len(active):
                rows = slice(starts[leaf], starts[leaf + 1] if leaf + 1 < len(starts) else len(ids))
                used, place = np.unique(self.of[active], return_inverse=True)
                scores = (anchors[used] @ vectors[rows].T.astype(exact))[place]
                least = np.maximum(self.low[active], last[active])[:, None]
                query, row = np.nonzero((scores >= least) & (scores <= self.high[active][:, None]))
                score, query, row = scores[query, row], active[query], row + rows.start
                fits = ((labels[row] == self.labels[self.of[query]]) == self.same) & (ids[row] != self.ids[self.of[query]])
                self.add(query[fits], ids[row[fits]], score[fits])

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed = np.unique(query)
        if len(changed):
            old_ids, old_scores = (f[changed].ravel() for f in self.found)
            query = np.concatenate([np.repeat(changed, self.most), query])
            _, ids, scores = _best(query, np.concatenate([old_ids, ids]), np.concatenate([old_scores, scores]), self.most)
            self.found[0][changed], self.found[1][changed] = ids.reshape(-1, self.most), scores.reshape(-1, self.most)


def _search(tree: DataFrame, anchors: tuple, of: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, most: int) -> DataFrame:
    """(query, id, score, rank): the best rows of all subtrees for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Wanted(anchors, of, low, high, same, most)
        for batch in batches:
            for row in range(len(batch)):
                wanted.search({name: column[row].as_py() for name, column in zip(batch.schema.names, batch.columns)})
        ids, scores = wanted.found
        query, place = np.nonzero(scores > -np.inf)
        score = np.clip(scores[query, place], -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(ids[query, place]), pa.array(score)], names=["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return tree.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    spark: SparkSession, rows: DataFrame, is_anchor: Column, scale: float = 1.0, positives: int = 5, negatives: int = 10,
    least: int = 30, most: int = 90, at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """Negatives for each anchor of ``rows`` (id, label, vector) and each of its positives.

    A score is the inner product with the anchor. Positives are the ``positives`` other rows of the anchor's
    label with the highest scores; negatives are the ``negatives`` best rows of other labels whose score is
    ``least`` to ``most`` per cent of the positive's. Equal scores go by id. Returned: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score.

    Rows with a null or a component that is not finite take no part, exact repeats count once, and rows that
    only share an id are rows of their own, but never partners of each other. Scores are exact below 2**53 and
    rounded above. Anchors are searched in blocks of about ``at_once``; each block's results are written.
    """
    tree = pack_tree(spark, rows, scale)
    anchors = usable(rows).where(is_anchor).select("id", "label", "vector")
    blocks = 1 + anchors.count() // at_once
    folder = run_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow()
        block = _arrays(table, scale)
        count, every = len(block[0]), np.arange(len(block[0]))
        unlimited = np.full(count, np.inf)
        found = _search(tree, block, every, -unlimited, unlimited, True, positives).select("query", "id", "score").toArrow()
        of, ids, scores = (found[name].to_numpy().astype(np.int64) for name in ("query", "id", "score"))
        low, high = (x.astype(np.float64) for x in (-(-least * scores // 100), most * scores // 100))
        pairs = spark.createDataFrame(pa.table({
            "query": np.arange(len(of), dtype=np.int32), "anchor_id": block[0][of], "positive_id": ids, "positive_score": scores}))
        near = _search(tree, block, of, low, high, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        near.join(F.broadcast(pairs), "query").select(*schema.replace(" long", "").replace(" int", "").split(", ")).write.parquet(f"{folder}/{number}")
    return spark.read.schema(schema).parquet(*(f"{folder}/{number}" for number in range(blocks)))

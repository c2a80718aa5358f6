"""Find benchmark passages inside documents, allowing for a budget of edits.

A region of a document within ``k`` edits of a passage of ``m`` characters shares at least
``m + 1 - q - k * q`` of its q-grams, all on diagonals at most ``k`` apart. Shared q-grams are
therefore counted per passage in overlapping diagonal bands, bands that meet this bound are
kept, and each is verified by a banded alignment.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.session import run_folder

from .batches import with_text_columns

Q = 8
EDIT_SHARE = 0.1
FILTER_BITS = 22
MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("position", T.LongType()), T.StructField("edits", T.LongType()),
]))


@lru_cache(maxsize=1)
def _folding() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case form and blankness of each character up to U+FFFF; longer lower-case forms stay."""
    low = [chr(c).lower() for c in range(0x10000)]
    fold = np.array([ord(x) if len(x) == 1 else c for c, x in enumerate(low)], np.uint32)
    return fold, np.array([chr(c).isspace() for c in range(0x10000)])


def fold_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Characters in lower case with each run of blanks as one space, and where each was in ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    fold, space = _folding()
    small = np.minimum(codes, 0xFFFF)
    blank = space[small]
    keep = ~blank
    keep[1:] |= blank[1:] & ~blank[:-1]
    keep[:1] = True
    return np.where(blank, 32, np.where(codes > 0xFFFF, codes, fold[small]))[keep].astype(np.uint32), np.flatnonzero(keep)


def grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q = 8 characters from each position on."""
    h = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for step, factor in ((1, 0xD6E8FEB86659FD93), (2, 0xCA5A826395121157), (4, 0xFF51AFD7ED558CCD)):
        h = h[:-step] * np.uint64(factor) + (h[step:] ^ (h[step:] >> np.uint64(29))) if len(h) > step else h[:0]
    return h


class PassageIndex:
    """The q-grams of benchmark passages, by hash, with the edit budget and bound of each passage."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        folded = [(i, fold_text(text.strip())[0]) for i, text in items]
        self.items = [(i, codes) for i, codes in folded if len(codes) >= Q]
        size = np.array([len(codes) for _, codes in self.items], np.int64)
        # The budget never grows past what one shared q-gram can still guarantee.
        self.budget = np.minimum((size * edit_share).astype(np.int64), (size - Q) // Q)
        self.bound = size + 1 - Q - self.budget * Q
        hashes = [grams(codes) for _, codes in self.items]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(size)), size + 1 - Q)[order]
        self.offset = np.concatenate([np.arange(len(h)) for h in hashes])[order] if hashes else order
        self.hash, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hash >> np.uint64(64 - FILTER_BITS)] = True

    def bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, band) of each diagonal band whose shared q-grams reach the passage's bound."""
        h = grams(codes)
        at = np.flatnonzero(self.seen[h >> np.uint64(64 - FILTER_BITS)]) if len(self.hash) else np.zeros(0, np.int64)
        known = np.minimum(np.searchsorted(self.hash, h[at]), max(len(self.hash) - 1, 0))
        hit = self.hash[known] == h[at] if len(at) else np.zeros(0, bool)
        at, known = at[hit], known[hit]
        times = self.count[known]
        posting = np.repeat(self.first[known] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        item = self.item[posting]
        step = np.maximum(self.budget[item], 1)
        # Bands are two steps wide and start at every step: a hit counts for two of them.
        offset = self.offset[posting]
        key = (item << 34) + (np.repeat(at, times) - offset) // step + (1 << 31)
        found = self._full(*np.unique(key, return_counts=True))
        if len(found):
            # In repetitive texts one q-gram of the passage hits many times; now each counts once.
            cells = np.union1d(found, found + 1)
            cell = np.minimum(np.searchsorted(cells, key), len(cells) - 1)
            near = cells[cell] == key
            once = np.unique((cell[near] << 32) + offset[near]) >> 32
            used, hits = np.unique(once, return_counts=True)
            found = self._full(cells[used], hits)
        return found >> 34, (found & ((1 << 34) - 1)) - (1 << 31)

    def _full(self, cells: np.ndarray, hits: np.ndarray) -> np.ndarray:
        """Bands, each of a cell and the next one, with as many hits as the passage's bound."""
        strong = cells[2 * hits >= self.bound[cells >> 34]]  # one of the two cells has half the hits
        if not len(strong):
            return strong
        bands = np.union1d(strong, strong - 1)
        total = np.zeros(len(bands), np.int64)
        for cell in (bands, bands + 1):
            at = np.minimum(np.searchsorted(cells, cell), len(cells) - 1)
            total += np.where(cells[at] == cell, hits[at], 0)
        return bands[total >= self.bound[bands >> 34]]

    def edits(self, item: int, band: int, codes: np.ndarray) -> tuple[int, int]:
        """Fewest edits that turn the passage into a stretch of ``codes`` near the band, and its start."""
        passage, k = self.items[item][1], max(int(self.budget[item]), 1)
        low, width = band * k - k, 4 * k + 1
        padded = np.full(len(passage) + width, 0xFFFFFFFF, np.uint32)
        start, stop = max(low, 0), min(low + len(padded), len(codes))
        padded[start - low : max(stop, start) - low] = codes[start : max(stop, start)]
        index, row = np.arange(width), np.zeros(width, np.int64)
        for i, char in enumerate(passage):
            new = row + (padded[i : i + width] != char)
            new[:-1] = np.minimum(new[:-1], row[1:] + 1)
            row = np.minimum.accumulate(new - index) + index
        best = int(row.argmin())
        return int(row[best]), max(low + best, 0)

    def matches(self, text: str) -> list[dict]:
        """Each passage found in the text: its id, about where it starts, and the edits."""
        codes, places = fold_text(text)
        best: dict[int, tuple[int, int]] = {}
        for item, band in zip(*self.bands(codes)):
            if best.get(int(item), (1, 0))[0] == 0:  # no other band can be closer
                continue
            edits, start = self.edits(int(item), int(band), codes)
            if edits <= self.budget[item]:
                best[int(item)] = min(best.get(int(item), (edits, start)), (edits, start))
        return [{"item_id": self.items[i][0], "position": int(places[min(s, len(places) - 1)]), "edits": e}
                for i, (e, s) in sorted(best.items())]


def with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, column: str = "matches", edit_share: float = EDIT_SHARE,
    block_characters: int = 5_000_000, keep: list[str] | None = None,
) -> DataFrame:
    """Every row of ``documents`` with the passages of ``benchmark`` (item_id, text) inside its whole text.

    Letter case and runs of blanks do not count as edits. Passages are indexed in blocks of about
    ``block_characters`` characters, each a pass over the documents. A pass is written to the shared folder before
    the next one begins, so a task never holds more than one block's index. Passages shorter than 8 characters, null ones included, match nothing.
    """
    spark = documents.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_characters
    kept = documents.columns if keep is None else keep
    result, every = documents.select(*kept, *(() if "text" in kept else ("text",))), F.array().cast(MATCHES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = PassageIndex([(r.item_id, r.text) for r in rows], edit_share)

        def search(texts: list[bytes], index: PassageIndex = index) -> list[list]:
            return [[index.matches(t.decode("utf-8", "replace")) or None for t in texts]]

        part = f"{column} {block}"
        result = with_text_columns(result, [T.StructField(part, MATCHES)], search)
        every = F.concat(every, F.coalesce(F.col(f"`{part}`"), F.array().cast(MATCHES)))
        if block < blocks - 1:
            folder = run_folder(spark, "benchmark-pass")
            result.write.parquet(folder)
            result = spark.read.schema(result.schema).parquet(folder)
    return result.withColumn(column, every).select(*kept, column)

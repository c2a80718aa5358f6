"""Near-duplicate documents by 64-bit SimHash fingerprints and an index of their bytes.

Two fingerprints within ``max_bits`` differing bits differ in at most that many of their 8
bytes, so at least ``8 - max_bits`` bytes agree at their positions. The index lists
fingerprints under positional bytes, taken ``LISTED`` at a time so that lists stay short; the
position sets are chosen so that every pair with the guaranteed number of agreeing bytes meets
in some list. Pairs from the lists are kept when they share enough positional bytes, and then
verified by their differing bits.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.session import run_folder

from .batches import with_text_columns
from .components import connected_components

# Any 5 of the 8 byte positions contain 3 of the same half, so one of these sets.
POSITION_SETS = [s for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for s in (tuple(p for p in half if p != out) for out in half)]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer: the majority of its shingles' hashes per bit.

    Words are runs of non-blank characters with A-Z in lower case. A text with fewer words than
    a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    shingles = [hashed(b" ".join(words[i : i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    ones = np.zeros(64, np.int64)
    for start in range(0, len(shingles), 100_000):
        block = np.array(shingles[start : start + 100_000], ">u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(shingles)).tobytes(), "big", signed=True)


def with_fingerprint(documents: DataFrame, shingle: int = 3, column: str = "fingerprint", keep: list[str] | None = None) -> DataFrame:
    """Every row of ``documents`` with the fingerprint of its whole text (null: empty)."""
    field = T.StructField(column, T.LongType())
    return with_text_columns(documents, [field], lambda texts: [[fingerprint(t, shingle) for t in texts]], keep=keep)


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * (7 - position)).bitwiseAND(F.lit(255))


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``fingerprint`` values with at most ``max_bits`` differing bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError(f"the index guarantees pairs of up to 3 differing bits, not {max_bits}")
    value = F.col("fingerprint")
    keys = []
    for number, positions in enumerate(POSITION_SETS):
        key = F.lit(number).cast("long")
        for position in positions:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(value, position))
        keys.append(key)
    listed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    a, b = listed.withColumnRenamed("fingerprint", "a"), listed.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((F.when(_byte(differing, p) == 0, 1).otherwise(0) for p in range(8)), F.lit(0))
    return (
        a.join(b, "key")
        .where((F.col("a") < F.col("b")) & (shared >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
        .select("a", "b")
    )


def near_duplicate_groups(spark: SparkSession, fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Group of every row of ``fingerprints`` (doc_id, fingerprint): the columns and ``component_id``.

    Rows are in one group when a chain of links joins them; equal fingerprints are always
    linked. ``component_id`` is the smallest doc_id of the group. Null ids are grouped too but
    never name a group unless it has no other id. The fingerprints are written to the shared
    folder first, so that the texts are read once.
    """
    folder = run_folder(spark, "fingerprints")
    fingerprints.write.parquet(folder)
    fingerprints = spark.read.schema(fingerprints.schema).parquet(folder)
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(spark, link_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(linked, distinct.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    ids = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return fingerprints.join(named.join(ids, "root").select("fingerprint", "component_id"), "fingerprint")

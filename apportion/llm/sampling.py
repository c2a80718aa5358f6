"""Bounded samples of rows for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows of a larger table, or all of a smaller one: those whose key has a small hash.

    The number varies by chance, a few per cent for thousands of rows. Every task filters its own
    rows, so nothing has to be sorted or gathered. Rows without a key go by their whole content.
    """
    total = rows.count()
    return rows if total <= most else rows.where(place(rows, key) < int(STEPS * most / total))


def place(rows: DataFrame, key: str = "doc_id") -> Column:
    """Where a row stands between 0 and ``STEPS``, by the hash of its key."""
    return F.pmod(F.when(F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key)), F.lit(STEPS))

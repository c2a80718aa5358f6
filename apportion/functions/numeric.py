"""Money and ratio expressions.

Money stays DECIMAL(18,2) through every sum, so totals do not depend on how
Spark partitions the rows; ratios are taken on the summed values as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from apportion.sources.tables import MONEY


def money(c: Column) -> Column:
    """Cast an aggregated amount back to DECIMAL(18,2)."""
    return c.cast(MONEY)


def money_sum(c: Column) -> Column:
    """Sum of non-null amounts, NULL when there are none."""
    return money(F.sum(c))


def money_sum_or_zero(c: Column) -> Column:
    """Sum of amounts with NULL counted as 0 (0 for an all-NULL group)."""
    return money(F.coalesce(F.sum(c), F.lit(0)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def row_total(columns: list[str]) -> Column:
    """Sum across columns of one row, NULLs counted as 0."""
    total = F.lit(0)
    for c in columns:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def display_number(c: Column, percent: bool = False) -> Column:
    """Render a number as text: rounded to 2 decimals half away from zero, ',' between
    thousands, '.' before decimals; percentages are shown x100 with a trailing '%'."""
    value = c * 100 if percent else c
    text = F.format_number(F.round(value, 2), 2)
    return F.concat(text, F.lit("%")) if percent else text

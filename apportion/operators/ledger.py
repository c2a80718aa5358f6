"""Ledger extract operators: parsing, expense selection, daily and per-cost-centre spend.

The extract's dates are text, so a date predicate can not reach the Parquet
scan; everything after the parse is a narrow projection plus aggregations
with map-side partial sums. A cost centre holding a tenth of all rows is
pre-aggregated inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.codes import code_suffix
from apportion.functions.dates import parse_entry_date
from apportion.functions.numeric import money_sum, money_sum_or_zero


def kind_is(kind: Column, value: str) -> Column:
    """Entry kind equals ``value`` without trailing blanks and ignoring case."""
    return F.coalesce(F.lower(F.rtrim(kind)) == value.lower(), F.lit(False))


def with_entry_day(ledger: DataFrame) -> DataFrame:
    """Replace the text ``entry_date`` with the parsed DATE (NULL when not a real date)."""
    return ledger.withColumn("entry_date", parse_entry_date(F.col("entry_date")))


def year_expenses(ledger: DataFrame, config: JobConfig) -> DataFrame:
    """Expense entries of the configured year, date parsed, every row kept."""
    parsed = with_entry_day(ledger.where(kind_is(F.col("kind"), config.expense_kind)))
    return parsed.where(F.year("entry_date") == config.year)


def ledger_filter(ledger: DataFrame, config: JobConfig) -> DataFrame:
    return year_expenses(ledger, config).select("entry_id", "batch_id", "entry_date", "mgmt_code", "amount")


def daily_amounts(rows: DataFrame, cc_key_length: int) -> DataFrame:
    """Sum of amounts per (entry_date, cc), cc being the last characters of mgmt_code."""
    return rows.groupBy(
        "entry_date", code_suffix(F.col("mgmt_code"), cc_key_length).alias("cc")
    ).agg(money_sum(F.col("amount")).alias("amount"))


def ledger_daily_sum(ledger: DataFrame, config: JobConfig) -> DataFrame:
    """Daily total per cost-centre key over every kind and year (parsed dates only)."""
    parsed = with_entry_day(ledger).where(F.col("entry_date").isNotNull())
    return daily_amounts(parsed, config.cc_key_length)


def daily_expenses(ledger: DataFrame, config: JobConfig) -> DataFrame:
    """Daily expense per cost centre for the configured year (unordered)."""
    return daily_amounts(year_expenses(ledger, config), config.cc_key_length)


def sort_daily(daily: DataFrame) -> DataFrame:
    """Date ascending, then cost centre descending with NULL last."""
    return daily.orderBy(F.col("entry_date").asc(), F.col("cc").desc_nulls_last())


def with_position(daily: DataFrame) -> DataFrame:
    """1-based place in the (date asc, cc desc) order.

    Rows are numbered within their date and shifted by the number of rows of earlier dates, so
    no task sorts the whole table and the result does not depend on how rows are partitioned.
    """
    within = Window.partitionBy("entry_date").orderBy(F.col("cc").desc_nulls_last())
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per date
    dates = daily.groupBy(F.col("entry_date").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    dates = dates.select("_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = daily.withColumn("_place", F.row_number().over(within))
    return (
        numbered.join(dates, F.col("entry_date").eqNullSafe(F.col("_day")))
        .withColumn("position", (F.col("_place") + F.col("_before")).cast("bigint"))
        .drop("_day", "_place", "_before")
    )


def month_of(date_col: Column) -> Column:
    return F.month(date_col).cast("int")


def year_to_date(daily: DataFrame, month: int) -> DataFrame:
    """Daily expense rows from January up to and including ``month``."""
    return daily.where(month_of(F.col("entry_date")) <= month)


def date_month_filter(ledger: DataFrame, month: int) -> DataFrame:
    """Rows whose text date parses to a date in ``month`` of any year."""
    parsed = with_entry_day(ledger)
    return parsed.where(month_of(F.col("entry_date")) == month).select("entry_id", "batch_id", "entry_date")


def monthly_spend(daily: DataFrame) -> DataFrame:
    """Spend per (cc, month) for non-null cost centres, NULL amounts counted as 0."""
    return (
        daily.where(F.col("cc").isNotNull())
        .groupBy("cc", month_of(F.col("entry_date")).alias("month"))
        .agg(money_sum_or_zero(F.col("amount")).alias("spent"))
    )


def spend_for_months(daily: DataFrame, months: list[int]) -> DataFrame:
    """Per (report month m, cc): spend in m and from January through m.

    The daily rows are first reduced to one row per (cc, calendar month); each of
    those feeds every requested report month at or after it. The fan-out is over
    at most twelve months of an already aggregated table, never over ledger rows.
    """
    per_month = monthly_spend(daily.where(month_of(F.col("entry_date")) <= max(months)))
    wanted = F.array(*[F.lit(m) for m in months])
    fed = per_month.withColumn(
        "report_month", F.explode(F.filter(wanted, lambda m: m >= F.col("month")))
    )
    return fed.groupBy(F.col("report_month").alias("month"), "cc").agg(
        money_sum_or_zero(F.when(F.col("month") == F.col("report_month"), F.col("spent"))).alias("spent_month"),
        money_sum_or_zero(F.col("spent")).alias("spent_ytd"),
    )


def spend_for_month_from_rows(expenses: DataFrame, month: int, cc_key_length: int) -> DataFrame:
    """Per cc: spend in ``month`` and from January through it, straight from expense rows.

    Each row feeds at most this one report month, so a single partially aggregated shuffle
    on (month, cc) replaces the daily and monthly steps. NULL amounts count as 0, as in
    :func:`spend_for_months`, whose result this equals.
    """
    month_col = month_of(F.col("entry_date"))
    rows = expenses.where(month_col <= month).select(
        code_suffix(F.col("mgmt_code"), cc_key_length).alias("cc"), month_col.alias("_m"), "amount"
    )
    return (
        rows.where(F.col("cc").isNotNull())
        .groupBy(F.lit(month).alias("month"), "cc")
        .agg(
            money_sum_or_zero(F.when(F.col("_m") == month, F.col("amount"))).alias("spent_month"),
            money_sum_or_zero(F.col("amount")).alias("spent_ytd"),
        )
    )

"""Named reads of the accounting ledger extract, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.functions.codes import code_suffix as last_chars
from apportion.functions.codes import trimmed_length
from apportion.functions.dates import parse_entry_date
from apportion.functions.numeric import money, money_sum_or_zero
from apportion.functions.text import normalize_text as fold
from apportion.operators import ledger
from apportion.operators.hierarchy import active_leaves
from apportion.sources.tables import read_table, read_wall_clock_ledger


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ledger_entries")


def ledger_expenses(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Daily expense of the year per cost centre, ordered by date then cost centre descending."""
    return ledger.sort_daily(ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig()))


def ledger_filter(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """One year's expense entries with the parsed date."""
    return ledger.ledger_filter(_ledger(spark, base_dir), config or JobConfig())


def ledger_daily_sum(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Total amount per accounting day and cost-centre key, over every kind and year."""
    return ledger.ledger_daily_sum(_ledger(spark, base_dir), config or JobConfig())


def ledger_sort(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Daily expense rows with their 1-based position in (date asc, cc desc) order."""
    return ledger.with_position(ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig()))


def preview(spark: SparkSession, base_dir: str, config: JobConfig | None = None, rows: int = 5) -> DataFrame:
    """The first rows of the daily expense table in its fixed order (a top-k, not a scan cap)."""
    daily = ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig())
    top = ledger.sort_daily(daily).limit(rows)
    w = Window.orderBy(F.col("entry_date").asc(), F.col("cc").desc_nulls_last())
    # The window runs over at most ``rows`` rows that TakeOrderedAndProject already selected.
    return top.withColumn("position", F.row_number().over(w).cast("bigint"))


def year_to_date_filter(
    spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None
) -> DataFrame:
    """Daily expense rows from January through the month."""
    return ledger.year_to_date(ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig()), month)


def date_month_filter(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Ledger rows whose date parses and falls in the month, any year."""
    return ledger.date_month_filter(_ledger(spark, base_dir), month)


def parse_entry_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct exported date text with its parsed calendar day (NULL when not a date)."""
    texts = _ledger(spark, base_dir).select("entry_date").distinct()
    return texts.withColumn("entry_day", parse_entry_date(F.col("entry_date")))


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year and month of each distinct parsed ledger date."""
    days = (
        _ledger(spark, base_dir)
        .select(parse_entry_date(F.col("entry_date")).alias("entry_day"))
        .where(F.col("entry_day").isNotNull())
        .distinct()
    )
    return days.select("entry_day", F.year("entry_day").alias("year"), F.month("entry_day").alias("month"))


def code_suffix(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each distinct management code with its cost-centre key and trimmed length."""
    config = config or JobConfig()
    codes = _ledger(spark, base_dir).select("mgmt_code").distinct()
    return codes.select(
        "mgmt_code",
        last_chars(F.col("mgmt_code"), config.cc_key_length).alias("cc"),
        trimmed_length(F.col("mgmt_code")).alias("code_length"),
    )


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct memo folded to lower-case, accent-free text without ',' and '.'.

    The fold runs once per distinct memo: memos repeat often, so the Python step sees
    far fewer rows than the ledger holds.
    """
    memos = _ledger(spark, base_dir).select("memo").distinct()
    return memos.withColumn("normalized", fold(F.col("memo")))


def spend_by_cost_center(
    spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None
) -> DataFrame:
    """Per cost centre, expense in the month and from January through it (one shuffle)."""
    config = config or JobConfig()
    rows = ledger.year_expenses(_ledger(spark, base_dir), config)
    return ledger.spend_for_month_from_rows(rows, month, config.cc_key_length).drop("month")


def monthly_spend_series(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Month-by-month expense per cost centre with a running year-to-date total.

    The running total is a window over one cost centre's at most twelve monthly rows.
    """
    daily = ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig())
    per_month = ledger.monthly_spend(daily)
    w = Window.partitionBy("cc").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("ytd", money(F.sum("spent").over(w)))


def late_postings(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Per cost centre and month, expense posted on time versus after the month's close."""
    config = config or JobConfig()
    entries = read_wall_clock_ledger(spark, base_dir)
    rows = ledger.year_expenses(entries, config).withColumn("cc", last_chars(F.col("mgmt_code"), config.cc_key_length))
    close = F.make_timestamp_ntz(
        F.year(F.add_months(F.col("entry_date"), 1)),
        F.month(F.add_months(F.col("entry_date"), 1)),
        F.lit(config.close_day),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    late = F.col("posted_at") >= close
    return rows.groupBy("cc", ledger.month_of(F.col("entry_date")).alias("month")).agg(
        money_sum_or_zero(F.when(~late, F.col("amount"))).alias("on_time"),
        money_sum_or_zero(F.when(late, F.col("amount"))).alias("late"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def ledger_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract rows delivered more than once: (entry_id, batch_id) with their copy count."""
    return (
        _ledger(spark, base_dir)
        .groupBy("entry_id", "batch_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def ledger_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries re-sent in later batches, with the first and latest batch amounts.

    Repeats within a batch are identical, so one row per (entry, batch) is kept by a
    distinct first; min_by/max_by then pick the amounts without a sort.
    """
    versions = _ledger(spark, base_dir).select("entry_id", "batch_id", "amount").distinct()
    per_entry = versions.groupBy("entry_id").agg(
        F.countDistinct("batch_id").alias("versions"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.min_by("amount", "batch_id").alias("first_amount"),
        F.max_by("amount", "batch_id").alias("last_amount"),
    )
    return per_entry.where(F.col("versions") > 1).withColumn(
        "change", money(F.col("last_amount") - F.col("first_amount"))
    )


def approx_spend_percentiles(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Approximate median and 90th percentile of daily expense per cost centre.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial
    summaries across tasks; accuracy 10000 bounds the rank error at 1/10000 of a group.
    """
    daily = ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig())
    rows = daily.where(F.col("cc").isNotNull() & F.col("amount").isNotNull())
    return rows.groupBy("cc").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx(F.col("amount").cast("double"), 0.5, 10000).alias("p50"),
        F.percentile_approx(F.col("amount").cast("double"), 0.9, 10000).alias("p90"),
    )


def approx_distinct_cost_centers(
    spark: SparkSession, base_dir: str, config: JobConfig | None = None
) -> DataFrame:
    """Approximate number of distinct cost centres with expense in each month (HyperLogLog++,
    1 % relative standard deviation)."""
    daily = ledger.daily_expenses(_ledger(spark, base_dir), config or JobConfig())
    return (
        daily.where(F.col("cc").isNotNull())
        .groupBy(ledger.month_of(F.col("entry_date")).alias("month"))
        .agg(F.approx_count_distinct("cc", 0.01).cast("double").alias("cost_centers"))
    )


def orphan_spend(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The year's expense per cost-centre key that matches no active leaf of the hierarchy (any
    company), with row and day counts: spend no report can attribute. Summed before the join.
    """
    config = config or JobConfig()
    rows = ledger.year_expenses(_ledger(spark, base_dir), config).withColumn(
        "cc", last_chars(F.col("mgmt_code"), config.cc_key_length)
    )
    leaves = active_leaves(read_table(spark, base_dir, "cost_centers"), config).select(F.col("code").alias("cc"))
    per_key = rows.groupBy("cc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("entry_date").alias("days"),
        money_sum_or_zero(F.col("amount")).alias("amount"),
    )
    return per_key.join(leaves, "cc", "left_anti")

"""How later ledger batches restate the revenue that past months recognised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.codes import code_suffix
from apportion.functions.numeric import money, money_sum_or_zero
from apportion.operators import base as B
from apportion.operators import ledger
from apportion.plans.monthly import MonthlyPlan
from apportion.sources.tables import load_inputs, read_wall_clock_ledger

# The same expense on three ledgers: as known at the month's close, as delivered, as corrected since.
LEDGERS = ("closing", "reported", "current")


def first_close(posted_at: Column, config: JobConfig) -> Column:
    """The first month of the year whose close comes after ``posted_at``; above 12 when none does, missing without a time."""
    before_close_day = (F.dayofmonth(posted_at) < config.close_day).cast("int")
    month = (F.year(posted_at) - config.year) * 12 + F.month(posted_at) - before_close_day
    return F.when(month < 1, 1).otherwise(month)


def known_versions(entries: DataFrame, config: JobConfig) -> DataFrame:
    """Every version of every entry with its number of ``copies``, the first month whose close knows it (``since``),
    the first whose close knows a later one (``until``, missing without one), and whether it is the ``latest``."""
    content = ("posted_at", "kind", "entry_date", "mgmt_code", "amount")
    versions = entries.groupBy("entry_id", "batch_id", *content).agg(F.count("*").alias("copies"))
    later = Window.partitionBy("entry_id").orderBy(F.desc("batch_id"))
    return versions.withColumn("since", first_close(F.col("posted_at"), config)).withColumns({
        "until": F.min("since").over(later.rowsBetween(Window.unboundedPreceding, -1)),
        "latest": F.row_number().over(later) == 1,
    })


def spend_per_ledger(entries: DataFrame, config: JobConfig) -> DataFrame:
    """Per month and cost centre, the expense from January on each of the three ledgers.

    At a close, an entry counts with the latest version posted by then. A version is thus in force from
    its own first close until that of a later version, so its amount is added in one month and taken
    back in another, and running totals over at most twelve months give every close in one pass.
    """
    known = known_versions(entries, config)
    month, amount, none = ledger.month_of(F.col("entry_date")), F.col("amount"), F.lit(0)

    def change(at: Column, closing: Column, reported: Column, current: Column) -> Column:
        return F.struct(at.alias("at"), *(money(c).alias(n) for n, c in zip(LEDGERS, (closing, reported, current))))

    changes = F.array(
        change(month, none, amount * F.col("copies"), F.when(F.col("latest"), amount)),
        change(F.greatest("since", month), F.when(F.col("since") < F.coalesce("until", F.lit(13)), amount), none, none),
        change(F.greatest("until", month), F.when(F.col("since") < F.col("until"), -amount), none, none),
    )
    changed = (
        ledger.year_expenses(known, config)
        .select(code_suffix(F.col("mgmt_code"), config.cc_key_length).alias("cc"), F.inline(changes))
        .where("cc is not null and at <= 12")
        .groupBy("cc", "at").agg(*(F.sum(n).alias(n) for n in LEDGERS))
    )
    return (
        changed.withColumn("month", F.explode(F.sequence("at", F.lit(12))))
        .groupBy("month", "cc").agg(*(money_sum_or_zero(F.col(n)).alias(n) for n in LEDGERS))
    )


def report_restatement(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Revenue to recognise per month, project and spend-based rule, on each of the three ledgers.

    ``closing_ytd`` is what the books could show when the month closed, ``reported_ytd`` what the monthly
    report shows from the whole delivered extract, and ``current_ytd`` what the corrected ledger gives.
    """
    config = config or JobConfig()
    plan = MonthlyPlan(load_inputs(spark, base_dir), list(range(1, 13)), config)
    spend = spend_per_ledger(read_wall_clock_ledger(spark, base_dir), config)
    rows = plan.attach_revenue.join(spend, ["month", "cc"], "left")
    rows = rows.withColumns({n: F.sum(n).over(B.per_project()) for n in LEDGERS})
    rows = B.with_coverage(B.flag_carriers(B.flag_first_row(rows), plan.inputs.carrier_overrides))
    carried = {n: F.when(F.col("is_carrier"), F.coalesce(n, F.lit(0))).otherwise(0).cast("double") for n in LEDGERS}
    return (
        rows.where(F.col("rule").isin(*config.proportional_rules))
        .groupBy("month", "project", "rule")
        .agg(*(F.sum(carried[n] * F.col("coverage")).alias(f"{n}_ytd") for n in LEDGERS))
    )

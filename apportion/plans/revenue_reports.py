"""What the month's revenue to recognise leads to: journal lines in whole cents, and the outlook to year end."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.functions.dates import snapshot_matches
from apportion.functions.numeric import money, money_sum, money_sum_or_zero, safe_ratio
from apportion.operators import ledger
from apportion.plans.apportionment import plan_for


def revenue_journal(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Journal lines per project, rule and cost centre for the rules that depend on spend.

    A project's revenue is shared by the month's spend. Shares are cut to whole cents, and the cents that are
    missing from the project's total go one each to the lines that lost most. Totals are added as decimals, so
    they do not depend on the order of rows.
    """
    plan = plan_for(spark, base_dir, month, config)
    rows = plan.apportionment.where(F.col("rule").isin(*plan.config.proportional_rules))
    per_cc = rows.groupBy("project", "rule", "cc").agg(
        money_sum_or_zero(F.col("spent_month")).alias("spent"), F.sum(F.col("apportioned_month").cast("decimal(28,8)")).alias("revenue"))
    group = Window.partitionBy("project", "rule")
    total, spent = F.sum("revenue").over(group), F.sum(F.when(F.col("cc").isNotNull(), F.col("spent"))).over(group)
    share = safe_ratio(total.cast("double") * F.col("spent").cast("double"), spent)
    lines = per_cc.select("project", "rule", "cc", "spent", F.round(total, 2).alias("total"), share.alias("share")).where("cc is not null and share is not null")
    whole = F.floor(F.round(F.col("share") * 100, 6)).cast("decimal(18,0)")
    lines = lines.withColumn("whole", whole)
    lost = group.orderBy(F.desc(F.round(F.col("share") * 100, 6) - F.col("whole")), "cc")
    missing = F.col("total") * 100 - F.sum("whole").over(group)
    cents = F.col("whole") + F.when(F.row_number().over(lost) <= missing, 1).otherwise(0)
    return lines.select("project", "rule", "cc", "spent", "share", money(cents / 100).alias("amount"))


def year_end_outlook(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Revenue each project will have recognised by year end if its cost centres spend at last year's pace.

    ``pace`` is last year's whole expense over that of its first months, for the project's cost centres;
    ``gap`` is the budgeted revenue that would be left.
    """
    plan = plan_for(spark, base_dir, month, config)
    rows = plan.apportionment.where(F.col("rule").isin(*plan.config.proportional_rules))
    recognised = rows.groupBy("project", "rule").agg(F.sum("apportioned_ytd").alias("recognised_ytd"))
    last_year = ledger.monthly_spend(ledger.daily_expenses(plan.inputs.ledger_entries, replace(plan.config, year=plan.config.year - 1)))
    by_cc = last_year.groupBy("cc").agg(F.sum("spent").alias("year"), F.sum(F.when(F.col("month") <= month, F.col("spent"))).alias("to_date"))
    pace = rows.select("project", "rule", "cc").distinct().join(by_cc, "cc").groupBy("project", "rule").agg(F.sum("year").alias("year"), F.sum("to_date").alias("to_date"))
    pace = pace.select("project", "rule", F.when(F.col("to_date") > 0, safe_ratio(F.col("year"), F.col("to_date"))).alias("pace"))
    budget = plan.revenue_budget.where(snapshot_matches(F.col("snapshot"), month)).groupBy("project").agg(money_sum(F.col("revenue_budget")).alias("budgeted"))
    outlook = recognised.join(pace, ["project", "rule"], "left").join(budget, "project", "left")
    outlook = outlook.withColumn("expected", F.col("recognised_ytd") * F.col("pace"))
    return outlook.select("project", "rule", "recognised_ytd", "pace", "expected", "budgeted", (F.col("budgeted").cast("double") - F.col("expected")).alias("gap"))

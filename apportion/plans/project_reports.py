"""Checks on the monthly report, per project and cost centre: revenue still to recognise, where
expense goes on its way to the report, spellings of project names, and past rule changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.functions.dates import snapshot_matches, snapshot_months
from apportion.functions.numeric import money, money_sum_or_zero
from apportion.functions.text import normalize_text
from apportion.operators import ledger
from apportion.plans.apportionment import plan_for
from apportion.session import run_folder
from apportion.sinks.tables import child
from apportion.sources.tables import read_rule_versions


def deferred_revenue(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Per project at month end, executed revenue less the revenue recognised so far.

    ``open_amount`` above 0 is revenue to defer, below 0 revenue recognised ahead of its execution. It
    is missing where nothing could be recognised. Projects without a budget line are shown too.
    """
    plan = plan_for(spark, base_dir, month, config)
    amounts = ("revenue_budget", "revenue_actual", "apportioned_ytd")
    of_month = snapshot_matches(F.col("snapshot"), month)
    sources = (plan.revenue_budget.where(of_month), plan.revenue_actual.where(of_month), plan.apportionment)
    rows = [df.select("project", amount) for df, amount in zip(sources, amounts)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    sums = every.where("project is not null").groupBy("project").agg(
        money_sum_or_zero(F.col("revenue_budget")).alias("budgeted"),
        money_sum_or_zero(F.col("revenue_actual")).alias("executed"),
        F.sum("apportioned_ytd").alias("recognised_ytd"),
    )
    return sums.withColumn("open_amount", F.col("executed").cast("double") - F.col("recognised_ytd"))


# What becomes of a cost centre's expense, the first that applies.
FATES = ("proportional", "full", "no_coverage", "not_computed", "no_rule", "unbudgeted", "not_active_leaf", "unknown_code", "no_code")


def expense_fates(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Each cost centre's expense to date and whether the month's report turns it into revenue.

    A cost centre with apportionment rows has the best fate of its rules; one without is either a
    leaf with no budget line, another code of the hierarchy, or unknown to it.
    """
    plan = plan_for(spark, base_dir, month, config)
    cfg = plan.config
    proportional = F.col("rule").isin(*cfg.proportional_rules)
    by_rule = (
        F.when(proportional & F.col("coverage").isNotNull(), 0).when(F.col("rule").isin(*cfg.full_rules), 1)
        .when(proportional, 2).when(F.col("rule") != cfg.default_rule, 3).otherwise(4)
    )
    known = (
        plan.apportionment.select("cc", by_rule.alias("fate"))
        .union(plan.leaf_cost_centers.select("cc", F.lit(5)))
        .union(plan.inputs.cost_centers.select("code", F.lit(6)))
        .groupBy("cc").agg(F.min("fate").alias("fate"))
    )
    of_month = F.when(ledger.month_of(F.col("entry_date")) == month, F.col("amount"))
    spent = ledger.year_to_date(plan.daily_expenses, month).groupBy("cc").agg(
        money_sum_or_zero(of_month).alias("spent_month"), money_sum_or_zero(F.col("amount")).alias("spent_ytd"))
    fate = F.when(F.col("cc").isNull(), 8).otherwise(F.coalesce("fate", F.lit(7)))
    return spent.join(known, "cc", "left").select(
        "cc", F.get(F.array(*map(F.lit, FATES)), fate).alias("fate"), "spent_month", "spent_ytd")


def spend_trace(
    spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None, out_dir: str | None = None,
) -> DataFrame:
    """Write the fate of every cost centre's expense (``cost_centers``) and the totals per fate (``fates``)."""
    out_dir = out_dir or run_folder(spark, f"spend-trace-{month:02d}")
    traced = expense_fates(spark, base_dir, month, config)
    traced.write.mode("overwrite").parquet(child(out_dir, "cost_centers"))
    written = spark.read.schema(traced.schema).parquet(child(out_dir, "cost_centers"))
    totals = written.groupBy("fate").agg(
        F.count("*").alias("cost_centers"), money(F.sum("spent_month")).alias("spent_month"), money(F.sum("spent_ytd")).alias("spent_ytd"))
    totals.write.mode("overwrite").parquet(child(out_dir, "fates"))
    return written


def project_spellings(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Every exact project name, where it occurs, and how many names differ from it only in case, accents,
    commas, dots or outer blanks: joins by exact name silently drop such projects."""
    plan = plan_for(spark, base_dir, config=config)
    places = {
        "in_budget": plan.expense_budget, "in_hierarchy": plan.leaf_cost_centers,
        "in_rules": plan.inputs.project_rules, "in_overrides": plan.inputs.carrier_overrides,
    }
    found = [df.select("project", *(F.lit(place == name).alias(name) for name in places)) for place, df in places.items()]
    names = reduce(DataFrame.union, found).where("project is not null").groupBy("project").agg(*(F.max(n).alias(n) for n in places))
    blanks = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
    folded = names.withColumn("folded", F.regexp_replace(normalize_text(F.col("project")), blanks, ""))
    return folded.select("project", "folded", F.count("*").over(Window.partitionBy("folded")).alias("spellings"), *places)


def rule_history(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Per month and budgeted project, the rules of the rule table in force at the month's end.

    Rows of one ``valid_from`` are a whole rule table. ``changed`` compares a project's rules with those
    of the latest earlier month that has it.
    """
    plan = plan_for(spark, base_dir, config=config)
    cfg = plan.config
    versions = read_rule_versions(spark, base_dir).distinct()
    # A version counts from the month it is delivered in; at most one per month remains.
    first = F.greatest(F.lit(1), (F.year("valid_from") - cfg.year) * 12 + F.month("valid_from"))
    in_force = (
        versions.where(F.year("valid_from") <= cfg.year).groupBy(first.alias("first")).agg(F.max("valid_from").alias("valid_from"))
        .select("valid_from", F.explode(F.sequence("first", F.lit(12))).alias("month"))
        .groupBy("month").agg(F.max("valid_from").alias("valid_from"))
    )
    budgeted = plan.expense_budget.where("project is not null and action is not null").select(
        F.explode(snapshot_months(F.col("snapshot"), list(range(1, 13)))).alias("month"), "project").distinct()
    rules = (
        budgeted.join(in_force, "month", "left").join(versions, ["valid_from", "project"], "left")
        .groupBy("month", "project", "valid_from")
        .agg(F.sort_array(F.collect_set(F.coalesce("rule", F.lit(cfg.default_rule)))).alias("rules"))
    )
    before = F.lag("rules").over(Window.partitionBy("project").orderBy("month"))
    return rules.withColumn("changed", F.col("rules") != before).select("month", "project", F.explode("rules").alias("rule"), "valid_from", "changed")

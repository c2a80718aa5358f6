"""Queries over the monthly apportionment plan, each a function of (spark, base_dir).

Each function builds a one-month :class:`MonthlyPlan` and returns one of its
step frames without the report-month tag. The month is a keyword argument
(validated before any work is planned).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import DEFAULT_MONTH, JobConfig, check_month
from apportion.functions.numeric import display_number, money, safe_ratio
from apportion.operators import strategies
from apportion.operators.base import with_coverage
from apportion.operators.rules import rules_report, unruled_projects as find_unruled
from apportion.plans.monthly import MonthlyPlan, project_summary, report_columns, single_month
from apportion.sources.tables import load_inputs, read_table

KEY = ["project", "action", "rule", "cc", "cc_parent", "unit"]


def plan_for(
    spark: SparkSession,
    base_dir: str,
    month: int = DEFAULT_MONTH,
    config: JobConfig | None = None,
    custom: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> MonthlyPlan:
    return MonthlyPlan(load_inputs(spark, base_dir), [check_month(month)], config, custom)


def classify_projects(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Budgeted-expense cells with their project's rule ('Outra Regra' by default)."""
    plan = plan_for(spark, base_dir, config=config)
    return plan.classified.select("snapshot", "project", "action", "expense_budget", "rule")


def revenue_pivot(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """One row per project: the month's budgeted revenue per nature and in total."""
    return single_month(plan_for(spark, base_dir, month, config).revenue_pivot)


def row_total(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Project revenue summed across the month's nature columns, every nature included.

    Natures are summed per (project, nature) first, then across natures, so the result
    does not depend on which natures are configured as columns.
    """
    plan = plan_for(spark, base_dir, month, config)
    per_nature = plan.monthly_revenue.groupBy("month", "project", "nature").agg(
        F.sum("revenue_budget").alias("_v")
    )
    return single_month(
        per_nature.groupBy("month", "project").agg(money(F.sum(F.coalesce(F.col("_v"), F.lit(0)))).alias("project_revenue"))
    )


def budget_by_action(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The month's budgeted expense per project, action and rule, with the least caption."""
    return single_month(plan_for(spark, base_dir, month, config).budget_by_action)


def project_budget_total(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Budget lines with their project's total budgeted expense."""
    return single_month(plan_for(spark, base_dir, month, config).project_budget_total)


def attach_cost_centers(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Budget lines joined to every leaf cost centre of their project and action."""
    return single_month(plan_for(spark, base_dir, month, config).attach_cost_centers)


def attach_revenue(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Cost-centre rows with their project's revenue per nature and in total."""
    return single_month(plan_for(spark, base_dir, month, config).attach_revenue)


def lookup_spend(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Cost-centre rows with their cost centre's month and YTD spend."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(plan.lookup_spend.select("month", *KEY, "spent_month", "spent_ytd"))


def project_spend_totals(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Cost-centre rows with their project's month and YTD spend."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(
        plan.project_spend_totals.select(
            "month", *KEY, "spent_month", "spent_ytd", "project_spent_month", "project_spent_ytd"
        )
    )


def first_row_flag(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Cost-centre rows with the flag of each project's first row in the fixed order."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(plan.carrier_rows.select("month", *KEY, "is_first"))


def carrier_rows(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Cost-centre rows with the flags of the rows that carry the project totals."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(plan.carrier_rows.select("month", *KEY, "is_first", "is_carrier"))


def carrier_check(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Projects whose totals land on no row or on several rows."""
    plan = plan_for(spark, base_dir, month, config)
    counts = plan.carrier_rows.groupBy("month", "project").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_carrier"), F.lit(1))).alias("carriers")
    )
    status = F.when(F.col("carriers") == 1, "ok").when(F.col("carriers") == 0, "none").otherwise("multiple")
    return single_month(counts.withColumn("status", status))


def coverage_ratio(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Each budgeted project's revenue, budget and coverage before masking."""
    plan = plan_for(spark, base_dir, month, config)
    budgets = plan.project_budget_total.select("month", "project", "project_budget").distinct()
    revenue = plan.revenue_pivot.select("month", "project", "project_revenue")
    joined = budgets.join(revenue, ["month", "project"], "left")
    return single_month(with_coverage(joined).select("month", "project", "project_revenue", "project_budget", "coverage"))


def mask_project_totals(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Base rows with project totals zeroed off carrier rows."""
    return single_month(plan_for(spark, base_dir, month, config).apportionment_base)


def apportionment_base(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The joined, totalled and masked table the apportionment rules read."""
    return single_month(plan_for(spark, base_dir, month, config).apportionment_base)


def apportionment(
    spark: SparkSession,
    base_dir: str,
    month: int = DEFAULT_MONTH,
    config: JobConfig | None = None,
    custom: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Every base row with the month and YTD revenue its rule recognises."""
    return single_month(plan_for(spark, base_dir, month, config, custom).apportionment)


def apportion_proportional(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Rows of the proportional rules: masked project spend x coverage."""
    plan = plan_for(spark, base_dir, month, config)
    rows = strategies.rows_of(plan.apportionment_base, plan.config.proportional_rules)
    return single_month(strategies.apply_builtin(rows, plan.config))


def apportion_full(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Rows of the full rule: nothing in the month, the masked project revenue in the YTD."""
    plan = plan_for(spark, base_dir, month, config)
    rows = strategies.rows_of(plan.apportionment_base, plan.config.full_rules)
    return single_month(strategies.apply_builtin(rows, plan.config))


def apportion_passthrough(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Rows of every other rule, unchanged, with both amounts missing."""
    plan = plan_for(spark, base_dir, month, config)
    computing = list(plan.config.proportional_rules) + list(plan.config.full_rules)
    rows = strategies.rows_not_of(plan.apportionment_base, computing)
    return single_month(strategies.apply_builtin(rows, plan.config))


def rule_dispatch(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The strategy each base row's rule selects."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(
        plan.apportionment_base.select("month", *KEY, strategies.strategy_name(plan.config).alias("strategy"))
    )


def union_by_name(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The per-rule results stacked by column name."""
    plan = plan_for(spark, base_dir, month, config)
    cfg = plan.config
    base = plan.apportionment_base
    computing = list(cfg.proportional_rules) + list(cfg.full_rules)
    parts = [
        strategies.apply_builtin(strategies.rows_of(base, cfg.proportional_rules), cfg),
        strategies.apply_builtin(strategies.rows_of(base, cfg.full_rules), cfg),
        strategies.rows_not_of(base, computing),
    ]
    return single_month(strategies.union_by_name(parts))


def custom_strategy(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The apportionment with a user strategy: pass-through '100% CONV' projects recognise a
    fixed 80 % of their masked spend."""
    return apportionment(spark, base_dir, month, config, custom={"100% CONV": strategies.fixed_rate(0.8)})


def report_filter(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Key and YTD amount of the apportioned rows the report keeps."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(plan.monthly_report.select("month", *KEY, "apportioned_ytd"))


def monthly_report(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The month's report rows (lazy; :func:`apportion.plans.jobs.run_monthly_job` writes them)."""
    plan = plan_for(spark, base_dir, month, config)
    return single_month(plan.monthly_report.select("month", *report_columns(plan.config)))


def project_apportionment_summary(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """One line per project and rule of the month's report."""
    return single_month(project_summary(plan_for(spark, base_dir, month, config).monthly_report))


def format_report(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """The report's key columns and numbers rendered as display text."""
    report = monthly_report(spark, base_dir, month, config)
    shown = ["expense_budget", "project_budget", "coverage", "apportioned_month", "apportioned_ytd"]
    return report.select(*KEY, *[display_number(F.col(c), percent="(%)" in c).alias(c) for c in shown])


def budget_execution(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Per project, the month's budget against ledger spend to date on all its cost centres,
    with the part spent on actions that have no budget line (which the report loses)."""
    plan = plan_for(spark, base_dir, month, config)
    budgets = plan.project_budget_total.select("month", "project", "project_budget").distinct()
    lines = plan.budget_by_action.select("month", "project", "action").distinct().withColumn("_budgeted", F.lit(True))
    leaves = plan.leaf_cost_centers.where(F.col("project").isNotNull()).select("project", "action", "cc")
    spend = plan.spend_by_cost_center.select("month", "cc", "spent_ytd")
    per_cc = (
        budgets.select("month", "project")
        .join(leaves, "project")
        .join(lines, ["month", "project", "action"], "left")
        .groupBy("month", "project", "cc")
        .agg(F.min(F.col("_budgeted").isNull()).alias("_unbudgeted"))
        .join(spend, ["month", "cc"], "left")
    )
    sums = per_cc.groupBy("month", "project").agg(
        money(F.coalesce(F.sum("spent_ytd"), F.lit(0))).alias("spent_ytd"),
        money(F.coalesce(F.sum(F.when(F.col("_unbudgeted"), F.col("spent_ytd"))), F.lit(0))).alias("unbudgeted_spent_ytd"),
    )
    out = budgets.join(sums, ["month", "project"], "left").select(
        "month",
        "project",
        "project_budget",
        F.coalesce(F.col("spent_ytd"), F.lit(0).cast("decimal(18,2)")).alias("spent_ytd"),
        F.coalesce(F.col("unbudgeted_spent_ytd"), F.lit(0).cast("decimal(18,2)")).alias("unbudgeted_spent_ytd"),
    )
    return single_month(out.withColumn("execution", safe_ratio(F.col("spent_ytd"), F.col("project_budget"))))


def unruled_projects(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Budgeted projects without an exact rule, with a near match differing by case or blanks."""
    plan = plan_for(spark, base_dir, config=config)
    return find_unruled(plan.expense_budget, plan.inputs.project_rules)


def rules_load(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each distinct (project, rule) pair of the rule table with validation flags."""
    return rules_report(read_table(spark, base_dir, "project_rules"), config or JobConfig())


def _essential_inputs(plan: MonthlyPlan) -> dict[str, DataFrame]:
    return {
        "revenue_budget": plan.revenue_budget,
        "expense_budget": plan.expense_budget,
        "leaf_cost_centers": plan.leaf_cost_centers,
        "ledger_expenses": plan.daily_expenses,
        "revenue_actual": plan.revenue_actual,
    }


def require_inputs(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Whether each essential input of the monthly job is empty.

    One Spark job answers all five: each input contributes at most one row
    (``limit(1)``), and the union of those rows is anti-joined with the names.
    """
    plan = plan_for(spark, base_dir, config=config)
    inputs = _essential_inputs(plan)
    present = None
    for name, df in inputs.items():
        probe = df.limit(1).select(F.lit(name).alias("input"))
        present = probe if present is None else present.unionByName(probe)
    names = spark.createDataFrame([(n,) for n in inputs], "input string")
    found = present.withColumn("_found", F.lit(True))
    return names.join(found, "input", "left").select("input", F.col("_found").isNull().alias("is_empty"))


def check_inputs(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> None:
    """Stop the monthly job when any essential input is empty."""
    empty = [r["input"] for r in require_inputs(spark, base_dir, config).where("is_empty").collect()]
    if empty:
        raise RuntimeError(f"monthly job stopped: empty essential inputs {sorted(empty)}")


def load_profile(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Row and column counts of every dataset the monthly job loads, in one Spark job."""
    plan = plan_for(spark, base_dir, config=config)
    datasets = {
        "revenue_budget": plan.revenue_budget,
        "revenue_actual": plan.revenue_actual,
        "expense_budget": plan.expense_budget,
        "plan_ratio": plan.plan_ratio,
        "leaf_cost_centers": plan.leaf_cost_centers,
        "ledger_expenses": plan.daily_expenses,
    }
    out = None
    for name, df in datasets.items():
        counted = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def report_month_change(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """Per project and rule of the reports of month m and m - 1: the year-to-date revenue to
    recognise in each and the change, explaining month-over-month movements.

    Both months come from one two-month plan: the cube and the ledger are read once.
    NULL amounts stay NULL in a month's sum only when all of its rows are NULL.
    """
    check_month(month)
    months = [m for m in (month - 1, month) if m >= 1]
    plan = MonthlyPlan(load_inputs(spark, base_dir), months, config)
    summary = project_summary(plan.monthly_report)
    both = summary.groupBy("project", "rule").agg(
        F.sum(F.when(F.col("month") == month, F.col("apportioned_ytd"))).alias("apportioned_ytd"),
        F.sum(F.when(F.col("month") == month - 1, F.col("apportioned_ytd"))).alias("previous_ytd"),
    )
    return both.withColumn("change", F.col("apportioned_ytd") - F.col("previous_ytd"))

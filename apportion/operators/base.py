"""Steps that build the project x action x cost-centre table the apportionment rules read.

Every frame here carries a ``month`` column: the report month it belongs to. One
pass over the inputs therefore serves one month or all twelve; a snapshot
caption is tagged with each requested month it names, and ledger spend is
reduced per (cc, calendar month) before it feeds the months at or after it.

The fact tables (cube, ledger) are aggregated before any join. What reaches
the joins and the per-project windows is dimension-sized (budget lines x cost
centres), so fact skew on a hot project or cost centre is absorbed by the
map-side partial aggregation and never lands on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.dates import snapshot_matches_any, snapshot_months
from apportion.functions.numeric import money, money_sum, money_sum_or_zero, safe_ratio


def zero() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def tag_months(rows: DataFrame, months: list[int]) -> DataFrame:
    """Keep rows whose snapshot names a requested month and tag them with that month.

    The plain predicate comes first so the optimizer can push it below aggregations on
    ``snapshot``; the tag is an explode over at most the requested months.
    """
    return rows.where(snapshot_matches_any(F.col("snapshot"), months)).withColumn(
        "month", F.explode(snapshot_months(F.col("snapshot"), months))
    )


def monthly_revenue(revenue_cells: DataFrame, months: list[int]) -> DataFrame:
    """Budgeted revenue cells of the months' snapshots, NULL projects dropped."""
    return tag_months(revenue_cells.where(F.col("project").isNotNull()), months)


def revenue_pivot(monthly_rev: DataFrame, config: JobConfig) -> DataFrame:
    """One row per (month, project): a summed column per configured nature (0 when absent)
    and ``project_revenue`` over every nature, configured or not.

    Conditional sums replace ``pivot``: the nature columns are fixed by configuration, so
    no pass over the data is needed to find them and the aggregation is a single stage.
    """
    per_nature = [
        money_sum_or_zero(F.when(F.col("nature") == label, F.col("revenue_budget"))).alias(name)
        for label, name in config.natures
    ]
    return monthly_rev.groupBy("month", "project").agg(
        *per_nature, money_sum(F.col("revenue_budget")).alias("project_revenue")
    )


def budget_lines(classified: DataFrame, months: list[int]) -> DataFrame:
    """Per (month, project, action, rule): summed budgeted expense and the least caption.

    The input is expense cube cells, already aggregated; they are hash-partitioned once by
    (month, project), which serves both this aggregate and the per-project budget window
    that follows, instead of one shuffle for each.
    """
    rows = classified.where(F.col("project").isNotNull() & F.col("action").isNotNull())
    return (
        tag_months(rows, months)
        .repartition("month", "project")
        .groupBy("month", "project", "action", "rule")
        .agg(money_sum_or_zero(F.col("expense_budget")).alias("expense_budget"), F.min("snapshot").alias("snapshot"))
    )


def per_project(*extra: str) -> Window:
    return Window.partitionBy("month", "project", *extra)


def with_project_budget(lines: DataFrame) -> DataFrame:
    """Project budget on every line, summed over lines before any cost-centre fan-out."""
    return lines.withColumn("project_budget", money(F.sum("expense_budget").over(per_project())))


def attach_cost_centers(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Each budget line with every leaf of its project and action (NULLs when none)."""
    return lines.join(leaves, ["project", "action"], "left").select(
        "month", "project", "action", "rule", "expense_budget", "snapshot", "project_budget", "cc", "cc_parent", "unit"
    )


def attach_revenue(rows: DataFrame, pivot: DataFrame, config: JobConfig) -> DataFrame:
    """Add the project's revenue per nature and in total; NULLs for projects without revenue."""
    return rows.join(pivot, ["month", "project"], "left").select(
        *rows.columns, *config.nature_columns, "project_revenue"
    )


def lookup_spend(rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Month and year-to-date spend of each row's cost centre, 0 when it has none."""
    return rows.join(spend, ["month", "cc"], "left").select(
        *rows.columns,
        F.coalesce(F.col("spent_month"), zero()).alias("spent_month"),
        F.coalesce(F.col("spent_ytd"), zero()).alias("spent_ytd"),
    )


def with_project_spend(rows: DataFrame) -> DataFrame:
    """Project month and YTD spend, summed over the project's cost-centre rows."""
    w = per_project()
    return rows.withColumn("project_spent_month", money(F.sum("spent_month").over(w))).withColumn(
        "project_spent_ytd", money(F.sum("spent_ytd").over(w))
    )


def first_row_key() -> Column:
    """Sort key of a project's rows: action, cc, unit, cc_parent, rule, ascending by code
    point with NULLs last. NULL-free, so equality on it is plain equality."""
    parts = []
    for name in ("action", "cc", "unit", "cc_parent", "rule"):
        parts += [F.col(name).isNull(), F.coalesce(F.col(name), F.lit(""))]
    return F.struct(*parts)


def flag_first_row(rows: DataFrame) -> DataFrame:
    """``is_first`` on the least row of each project: a windowed MIN of the sort key, so no
    sort of the partition is needed."""
    key = first_row_key()
    return rows.withColumn("is_first", key == F.min(key).over(per_project()))


def flag_carriers(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """``is_carrier``: the first row, or for an overridden project every row of its unit."""
    o = overrides.select(F.col("project").alias("_oproject"), F.col("unit").alias("_ounit"))
    joined = rows.join(o, rows.project == o._oproject, "left")
    carrier = F.when(
        F.col("_oproject").isNotNull(), F.coalesce(F.col("unit") == F.col("_ounit"), F.lit(False))
    ).otherwise(F.col("is_first"))
    return joined.withColumn("is_carrier", carrier).drop("_oproject", "_ounit")


def mask_project_totals(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Zero project-level totals off carrier rows (NULLs included) so columns sum to the
    project total; carrier rows keep their values."""
    return rows.withColumns(
        {c: F.when(F.col("is_carrier"), F.col(c)).otherwise(zero()) for c in columns}
    )


def with_coverage(rows: DataFrame) -> DataFrame:
    """Project revenue over project budget as DOUBLE, NULL when either is NULL or the budget
    is 0. Taken before masking."""
    return rows.withColumn("coverage", safe_ratio(F.col("project_revenue"), F.col("project_budget")))


def base_columns(config: JobConfig) -> list[str]:
    return [
        "project", "action", "rule", "expense_budget", "snapshot", "project_budget",
        "cc", "cc_parent", "unit", *config.nature_columns, "project_revenue", "coverage",
        "spent_month", "spent_ytd", "project_spent_month", "project_spent_ytd",
    ]

"""Reads of the budget cube: slicer, non-empty cells and the four named cube queries.

A cube query is a group-by over the fact table under a slicer. Non-empty
semantics come for free: only tuples that occur in the facts form groups, so
no dimension cross product is ever built. Partial aggregation runs before the
shuffle, so a hot entity or project does not land on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.numeric import money_sum, safe_ratio

MEASURES = ("revenue_budget", "revenue_actual", "expense_budget", "expense_plan", "levy_expense_actual")

# Raw cube result headers (as the finance cube returns them) and the column names used
# throughout the job.
CUBE_HEADERS = {
    "[PPA].[PPA com Fotografia].[Descrição de PPA com Fotografia].[MEMBER_CAPTION]": "snapshot",
    "[Iniciativa].[Iniciativas].[Iniciativa].[MEMBER_CAPTION]": "project",
    "[Ação].[Ação].[Nome de Ação].[MEMBER_CAPTION]": "action",
    "[Natureza Orçamentária].[Código Estruturado 4 nível].[Código Estruturado 4 nível].[MEMBER_CAPTION]": "nature_code",
    "[Natureza Orçamentária].[Descrição de Natureza 4 nível].[Descrição de Natureza 4 nível].[MEMBER_CAPTION]": "nature",
    "[Measures].[ReceitaAjustado]": "revenue_budget",
    "[Measures].[DespesaAjustado]": "expense_budget",
    "[Measures].[Executado_Receita_ano]": "revenue_actual",
}


def slicer(entity_id: int, first_period: int, last_period: int) -> Column:
    """Entity and inclusive period range; both columns are plain comparisons, so the
    predicate reaches the Parquet scan as pushed filters."""
    return (F.col("entity_id") == entity_id) & F.col("period").between(first_period, last_period)


def slice_cube(cube: DataFrame, config: JobConfig) -> DataFrame:
    """Cube facts of the configured entity and year; entity and period are not output."""
    return cube.where(slicer(config.entity_id, config.first_period, config.last_period)).drop(
        "entity_id", "period"
    )


def cube_query(
    facts: DataFrame,
    dimensions: list[str],
    measures: dict[str, Column],
    non_empty: list[str] | None = None,
    positive: str | None = None,
) -> DataFrame:
    """Generic cube read over already-sliced facts.

    ``measures`` maps output names to aggregate expressions. A cell is kept when at
    least one of the ``non_empty`` measures (all of them by default) is non-null;
    ``positive`` additionally keeps only cells whose aggregated measure is above 0.
    """
    cells = facts.groupBy(*dimensions).agg(*[expr.alias(name) for name, expr in measures.items()])
    present = [F.col(m).isNotNull() for m in (non_empty or list(measures))]
    keep = present[0]
    for p in present[1:]:
        keep = keep | p
    if positive:
        keep = keep & (F.col(positive) > 0)
    return cells.where(keep)


def rename_cube_headers(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename raw bracketed cube headers to plain names; absent headers are ignored and
    other columns are kept. ``withColumnsRenamed`` never parses the dotted names."""
    mapping = mapping or CUBE_HEADERS
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def revenue_budget(facts: DataFrame) -> DataFrame:
    """Positive budgeted revenue by snapshot, project and nature."""
    return cube_query(
        facts,
        ["snapshot", "project", "nature_code", "nature"],
        {"revenue_budget": money_sum(F.col("revenue_budget"))},
        positive="revenue_budget",
    )


def revenue_actual(facts: DataFrame) -> DataFrame:
    """Positive executed revenue by snapshot, project and nature."""
    return cube_query(
        facts,
        ["snapshot", "project", "nature_code", "nature"],
        {"revenue_actual": money_sum(F.col("revenue_actual"))},
        positive="revenue_actual",
    )


def expense_budget(facts: DataFrame) -> DataFrame:
    """Budgeted expense by snapshot, project and action; zero and negative cells stay."""
    return cube_query(
        facts,
        ["snapshot", "project", "action"],
        {"expense_budget": money_sum(F.col("expense_budget"))},
    )


def plan_ratio(facts: DataFrame) -> DataFrame:
    """Levy-funded actual expense, budgeted revenue, planned expense and revenue/plan by
    snapshot, project and calendar month."""
    cells = cube_query(
        facts.withColumn("month", (F.col("period") % 100).cast("int")),
        ["snapshot", "project", "month"],
        {
            "levy_expense_actual": money_sum(F.col("levy_expense_actual")),
            "revenue_budget": money_sum(F.col("revenue_budget")),
            "expense_plan": money_sum(F.col("expense_plan")),
        },
    )
    return cells.withColumn("ratio", safe_ratio(F.col("revenue_budget"), F.col("expense_plan")))


def slice_with_period(cube: DataFrame, config: JobConfig) -> DataFrame:
    """Like :func:`slice_cube` but keeps ``period`` for per-month reads."""
    return cube.where(slicer(config.entity_id, config.first_period, config.last_period)).drop("entity_id")


def nonempty_tuples(facts: DataFrame, dimensions: list[str], measure: str) -> DataFrame:
    """Distinct dimension tuples holding at least one non-null value of ``measure``."""
    return facts.where(F.col(measure).isNotNull()).select(*dimensions).distinct()


def fine_cells(facts: DataFrame) -> DataFrame:
    """Sliced facts summed once at the finest grain every monthly read needs
    (snapshot, project, action, nature), with counts of non-null values.

    The revenue and expense reads roll up from these cells, so one scan and one
    partial aggregation of the facts serve both; identical subtrees share one shuffle
    through exchange reuse.
    """
    return facts.groupBy("snapshot", "project", "action", "nature_code", "nature").agg(
        F.sum("revenue_budget").alias("revenue_budget"),
        F.sum("revenue_actual").alias("revenue_actual"),
        F.sum("expense_budget").alias("expense_budget"),
        F.count("expense_budget").alias("expense_lines"),
    )


def revenue_budget_from_cells(cells: DataFrame) -> DataFrame:
    out = cells.groupBy("snapshot", "project", "nature_code", "nature").agg(
        money_sum(F.col("revenue_budget")).alias("revenue_budget")
    )
    return out.where(F.col("revenue_budget") > 0)


def revenue_actual_from_cells(cells: DataFrame) -> DataFrame:
    out = cells.groupBy("snapshot", "project", "nature_code", "nature").agg(
        money_sum(F.col("revenue_actual")).alias("revenue_actual")
    )
    return out.where(F.col("revenue_actual") > 0)


def expense_budget_from_cells(cells: DataFrame) -> DataFrame:
    out = cells.groupBy("snapshot", "project", "action").agg(
        money_sum(F.col("expense_budget")).alias("expense_budget"), F.sum("expense_lines").alias("_lines")
    )
    return out.where(F.col("_lines") > 0).drop("_lines")

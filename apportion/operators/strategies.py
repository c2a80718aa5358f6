"""Apportionment rules: how much revenue each base row recognises.

A built-in strategy is a pair of column expressions (month amount, year-to-date
amount), so dispatching on the rule label is one ``CASE WHEN`` per amount in a
single projection: no split, no per-rule pass over the data. A user strategy
is a DataFrame -> DataFrame function applied to all rows of its rule, across
projects, and stacked back by column name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.config import JobConfig

AMOUNTS = ("apportioned_month", "apportioned_ytd")


def no_amount() -> Column:
    return F.lit(None).cast("double")


@dataclass(frozen=True)
class Strategy:
    name: str
    month: Callable[[], Column]
    ytd: Callable[[], Column]


PROPORTIONAL = Strategy(
    "proportional",
    lambda: F.col("project_spent_month").cast("double") * F.col("coverage"),
    lambda: F.col("project_spent_ytd").cast("double") * F.col("coverage"),
)
FULL = Strategy(
    "full",
    lambda: F.lit(0.0),
    lambda: F.col("project_revenue").cast("double"),
)
PASSTHROUGH = Strategy("passthrough", no_amount, no_amount)


def rule_strategies(config: JobConfig) -> dict[str, Strategy]:
    """Rule label -> built-in strategy; labels not listed fall back to pass-through."""
    table = {rule: PROPORTIONAL for rule in config.proportional_rules}
    table.update({rule: FULL for rule in config.full_rules})
    return table


def _dispatch(table: dict[str, Strategy], pick: Callable[[Strategy], Column], default: Column) -> Column:
    by_strategy: dict[str, tuple[Strategy, list[str]]] = {}
    for rule, strategy in table.items():
        by_strategy.setdefault(strategy.name, (strategy, []))[1].append(rule)
    expr = None
    for strategy, rules in by_strategy.values():
        cond = F.col("rule").isin(*rules)
        expr = F.when(cond, pick(strategy)) if expr is None else expr.when(cond, pick(strategy))
    return default if expr is None else expr.otherwise(default)


def strategy_name(config: JobConfig) -> Column:
    """Name of the strategy each row's rule selects (exact label match)."""
    return _dispatch(rule_strategies(config), lambda s: F.lit(s.name), F.lit(PASSTHROUGH.name))


def apply_builtin(base: DataFrame, config: JobConfig) -> DataFrame:
    """Both amounts on every row, chosen by rule; both columns always present."""
    table = rule_strategies(config)
    return base.withColumns(
        {
            "apportioned_month": _dispatch(table, lambda s: s.month(), PASSTHROUGH.month()).cast("double"),
            "apportioned_ytd": _dispatch(table, lambda s: s.ytd(), PASSTHROUGH.ytd()).cast("double"),
        }
    )


def rows_of(base: DataFrame, rules: list[str] | tuple[str, ...]) -> DataFrame:
    return base.where(F.col("rule").isin(*rules))


def rows_not_of(base: DataFrame, rules: list[str] | tuple[str, ...]) -> DataFrame:
    return base.where(~F.col("rule").isin(*rules)) if rules else base


def union_by_name(parts: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, NULL for columns a part lacks, repeats kept."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def apportion(
    base: DataFrame,
    config: JobConfig,
    custom: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataFrame:
    """Apply every rule: built-in strategies by expression, user strategies per rule.

    A user strategy receives all rows of its rule (with both amount columns absent) and
    returns them with ``apportioned_month`` and ``apportioned_ytd``; it overrides a
    built-in strategy of the same label.
    """
    if not custom:
        return apply_builtin(base, config)
    columns = base.columns + list(AMOUNTS)
    builtin = apply_builtin(rows_not_of(base, list(custom)), config)
    parts = [builtin]
    for rule, fn in custom.items():
        parts.append(fn(rows_of(base, [rule])).withColumns({a: F.col(a).cast("double") for a in AMOUNTS}))
    return union_by_name(parts).select(*columns)


def report_filter(apportioned: DataFrame, config: JobConfig) -> DataFrame:
    """Drop the fallback rule and zero year-to-date amounts; a NULL amount is kept."""
    return apportioned.where(
        (F.col("rule") != config.default_rule) & ~F.col("apportioned_ytd").eqNullSafe(0.0)
    )


def fixed_rate(rate: float) -> Callable[[DataFrame], DataFrame]:
    """Example user strategy: recognise a fixed share of the project's masked spend."""

    def apply(rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {
                "apportioned_month": F.col("project_spent_month").cast("double") * F.lit(rate),
                "apportioned_ytd": F.col("project_spent_ytd").cast("double") * F.lit(rate),
            }
        )

    return apply

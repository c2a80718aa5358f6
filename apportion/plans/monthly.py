"""The monthly apportionment plan, one lazily built DataFrame per step.

``MonthlyPlan(inputs, months)`` declares the whole job as one logical plan;
nothing runs until a caller acts on a frame. Every step frame carries the
report ``month``, so the same plan answers one month or the whole year.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.config import JobConfig, check_months
from apportion.operators import base as B
from apportion.operators import cube, hierarchy, ledger, rules, strategies
from apportion.sources.tables import Inputs


class MonthlyPlan:
    def __init__(
        self,
        inputs: Inputs,
        months: list[int],
        config: JobConfig | None = None,
        custom: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.inputs = inputs
        self.months = check_months(months)
        self.config = config or JobConfig()
        self.custom = custom

    # ---- named source queries -------------------------------------------------
    @cached_property
    def cube_slice(self) -> DataFrame:
        return cube.slice_cube(self.inputs.cube_fact, self.config)

    @cached_property
    def cube_cells(self) -> DataFrame:
        return cube.fine_cells(self.cube_slice)

    # Cube reads come straight from the slice, so each one prunes its columns and pushes
    # its own predicates; once the fine cells are persisted they roll up from those.
    _cells_persisted = False

    @cached_property
    def revenue_budget(self) -> DataFrame:
        if self._cells_persisted:
            return cube.revenue_budget_from_cells(self.cube_cells)
        return cube.revenue_budget(self.cube_slice)

    @cached_property
    def revenue_actual(self) -> DataFrame:
        if self._cells_persisted:
            return cube.revenue_actual_from_cells(self.cube_cells)
        return cube.revenue_actual(self.cube_slice)

    @cached_property
    def expense_budget(self) -> DataFrame:
        if self._cells_persisted:
            return cube.expense_budget_from_cells(self.cube_cells)
        return cube.expense_budget(self.cube_slice)

    @cached_property
    def plan_ratio(self) -> DataFrame:
        return cube.plan_ratio(cube.slice_with_period(self.inputs.cube_fact, self.config))

    @cached_property
    def leaf_cost_centers(self) -> DataFrame:
        return hierarchy.leaf_cost_centers(self.inputs.cost_centers, self.config)

    @cached_property
    def daily_expenses(self) -> DataFrame:
        return ledger.daily_expenses(self.inputs.ledger_entries, self.config)

    SOURCE_STEPS = ("revenue_budget", "revenue_actual", "expense_budget", "leaf_cost_centers", "daily_expenses")

    def persist_sources(self) -> dict[str, int]:
        """Persist the five aggregated source datasets and count them in one Spark job.

        The cube is read once: its slice is summed to fine cells (persisted), and the three
        cube reads roll up from those. The counts answer the job's emptiness check, and the
        report then reads the persisted aggregates instead of rescanning the facts. A lost
        cached block is recomputed from lineage. Returns dataset name -> row count.

        Call it before any step frame is used, so the cube reads are built on the cells.
        """
        self.cube_cells.persist(StorageLevel.MEMORY_AND_DISK)
        self._cells_persisted = True
        self._sources_persisted = True
        frames = {name: getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK) for name in self.SOURCE_STEPS}
        counts = None
        for name, df in frames.items():
            c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
            counts = c if counts is None else counts.unionByName(c)
        return {r["dataset"]: r["rows"] for r in counts.collect()}

    def unpersist_sources(self) -> None:
        for name in self.SOURCE_STEPS:
            getattr(self, name).unpersist()
        self.cube_cells.unpersist()

    # ---- base table steps -------------------------------------------------------
    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return B.monthly_revenue(self.revenue_budget, self.months)

    @cached_property
    def revenue_pivot(self) -> DataFrame:
        return B.revenue_pivot(self.monthly_revenue, self.config)

    @cached_property
    def classified(self) -> DataFrame:
        return rules.classify(self.expense_budget, self.inputs.project_rules, self.config)

    @cached_property
    def budget_by_action(self) -> DataFrame:
        return B.budget_lines(self.classified, self.months)

    @cached_property
    def project_budget_total(self) -> DataFrame:
        return B.with_project_budget(self.budget_by_action)

    @cached_property
    def attach_cost_centers(self) -> DataFrame:
        return B.attach_cost_centers(self.project_budget_total, self.leaf_cost_centers)

    @cached_property
    def attach_revenue(self) -> DataFrame:
        return B.attach_revenue(self.attach_cost_centers, self.revenue_pivot, self.config)

    _sources_persisted = False

    @cached_property
    def spend_by_cost_center(self) -> DataFrame:
        # One month, nothing persisted: one shuffle straight from the ledger rows. Otherwise
        # reduce per (cc, calendar month) first, then feed each report month.
        if len(self.months) == 1 and not self._sources_persisted:
            return ledger.spend_for_month_from_rows(
                ledger.year_expenses(self.inputs.ledger_entries, self.config), self.months[0], self.config.cc_key_length
            )
        return ledger.spend_for_months(self.daily_expenses, self.months)

    @cached_property
    def lookup_spend(self) -> DataFrame:
        return B.lookup_spend(self.attach_revenue, self.spend_by_cost_center)

    @cached_property
    def project_spend_totals(self) -> DataFrame:
        return B.with_project_spend(self.lookup_spend)

    @cached_property
    def carrier_rows(self) -> DataFrame:
        flagged = B.flag_first_row(self.project_spend_totals)
        return B.flag_carriers(flagged, self.inputs.carrier_overrides)

    @cached_property
    def unmasked_base(self) -> DataFrame:
        return B.with_coverage(self.carrier_rows)

    @cached_property
    def apportionment_base(self) -> DataFrame:
        masked = B.mask_project_totals(self.unmasked_base, self.config.masked_columns)
        return masked.select("month", *B.base_columns(self.config))

    # ---- rules and report ---------------------------------------------------------
    @cached_property
    def apportionment(self) -> DataFrame:
        return strategies.apportion(self.apportionment_base, self.config, self.custom)

    @cached_property
    def monthly_report(self) -> DataFrame:
        return strategies.report_filter(self.apportionment, self.config)


def report_columns(config: JobConfig) -> list[str]:
    return B.base_columns(config) + list(strategies.AMOUNTS)


def single_month(df: DataFrame) -> DataFrame:
    """Drop the report-month tag of a one-month plan."""
    return df.drop("month")


def project_summary(report: DataFrame) -> DataFrame:
    """One row per (month, project, rule) of a report: row count, coverage and amount sums."""
    return report.groupBy("month", "project", "rule").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("coverage").alias("coverage"),
        F.sum("apportioned_month").alias("apportioned_month"),
        F.sum("apportioned_ytd").alias("apportioned_ytd"),
    )

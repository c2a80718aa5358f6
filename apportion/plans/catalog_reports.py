"""Source-level entry points: datasets by name and SQL texts sent to a named connection."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from apportion.plans import cube_reports as C
from apportion.plans import hierarchy_reports as H
from apportion.plans import ledger_reports as L
from apportion.session import run_folder
from apportion.sources.catalog import describe, load_datasets
from apportion.sources.connections import CatalogConnection, run_sql
from apportion.sources.stored_queries import StoredQuery, import_stored

# Datasets the monthly job loads, by name.
DATASETS = {
    "revenue_budget": C.revenue_budget,
    "revenue_actual": C.revenue_actual,
    "expense_budget": C.expense_budget,
    "plan_ratio": C.plan_ratio,
    "leaf_cost_centers": H.leaf_cost_centers,
    "ledger_expenses": L.ledger_expenses,
}

# Datasets kept as SQL texts beside this module.
STORED = {"ledger": StoredQuery("lake", Path(__file__).with_name("ledger_expenses.sql"), "entry_date", "2025-01-01", "2026-01-01")}

DEFAULT_REQUEST = "revenue_budget, Leaf_Cost_Centers ,LEDGER_EXPENSES"

# Active leaf cost centres with their hierarchy labels, as a whole SQL text.
LEAF_COST_CENTERS_TEXT = """
SELECT DISTINCT c.code AS cc, a.code AS cc_parent, a.label AS action, p.label AS project, c.label AS unit
FROM cost_centers c
LEFT JOIN cost_centers p ON p.company_id = c.company_id AND p.code = substring_index(c.code, '.', 1)
LEFT JOIN cost_centers a ON a.company_id = c.company_id AND a.code = substring_index(c.code, '.', 2)
WHERE length(rtrim(c.code)) = 16 AND coalesce(lower(trim(c.active)) = 't', false)
"""


def named_datasets(spark: SparkSession, base_dir: str, names: str | list[str] = DEFAULT_REQUEST) -> DataFrame:
    """Load the requested datasets by name and describe them (rows and columns each)."""
    return describe(load_datasets(spark, base_dir, names, DATASETS))


def sql_source(spark: SparkSession, base_dir: str, sql: str = LEAF_COST_CENTERS_TEXT, connection: str = "lake") -> DataFrame:
    """Run a whole SQL text on a named connection; ``lake`` is the folder's tables as views."""
    return run_sql(spark, {"lake": CatalogConnection(base_dir)}, connection, sql)


def stored_query_import(spark: SparkSession, base_dir: str, name: str = "ledger", path: str | None = None) -> DataFrame:
    """Import a dataset by the name of its stored SQL text into a table and return the table."""
    return import_stored(spark, {"lake": CatalogConnection(base_dir)}, STORED, name, path or run_folder(spark, f"import-{name}"))

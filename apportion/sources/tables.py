"""Declared schemas of the job's input tables and their Parquet readers.

Every input is read with a declared ``StructType``: a drifting file can not
silently change a type, and Spark skips schema inference over the files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUBE_FACT = T.StructType(
    [
        T.StructField("fact_id", T.LongType()),
        T.StructField("entity_id", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("nature_code", T.StringType()),
        T.StructField("nature", T.StringType()),
        T.StructField("revenue_budget", MONEY),
        T.StructField("revenue_actual", MONEY),
        T.StructField("expense_budget", MONEY),
        T.StructField("expense_plan", MONEY),
        T.StructField("levy_expense_actual", MONEY),
    ]
)

LEDGER_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("company_id", T.IntegerType()),
        T.StructField("entry_date", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("mgmt_code", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("document_no", T.StringType()),
        T.StructField("memo", T.StringType()),
    ]
)

COST_CENTERS = T.StructType(
    [
        T.StructField("company_id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("active", T.StringType()),
    ]
)

PROJECT_RULES = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("rule", T.StringType()),
    ]
)

CARRIER_OVERRIDES = T.StructType(
    [
        T.StructField("project", T.StringType()),
        T.StructField("unit", T.StringType()),
    ]
)

RULE_VERSIONS = T.StructType(
    [
        T.StructField("valid_from", T.DateType()),
        T.StructField("project", T.StringType()),
        T.StructField("rule", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "cube_fact": CUBE_FACT,
    "ledger_entries": LEDGER_ENTRIES,
    "cost_centers": COST_CENTERS,
    "project_rules": PROJECT_RULES,
    "carrier_overrides": CARRIER_OVERRIDES,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known tables: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The five input tables of the apportionment job, unevaluated."""

    cube_fact: DataFrame
    ledger_entries: DataFrame
    cost_centers: DataFrame
    project_rules: DataFrame
    carrier_overrides: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return Inputs(**{name: read_table(spark, base_dir, name) for name in SCHEMAS})


def read_rule_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule tables delivered over time; the monthly job itself does not need them."""
    return spark.read.schema(RULE_VERSIONS).parquet(table_path(base_dir, "rule_versions"))


def read_wall_clock_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with ``posted_at`` as stored, without a zone, so that a close date means the same in every session."""
    fields = [T.StructField(f.name, T.TimestampNTZType() if f.name == "posted_at" else f.dataType) for f in LEDGER_ENTRIES]
    return spark.read.schema(T.StructType(fields)).parquet(table_path(base_dir, "ledger_entries"))

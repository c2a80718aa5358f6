"""Named reads of the cost-centre hierarchy, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.config import JobConfig
from apportion.operators import hierarchy
from apportion.sources.tables import read_table


def _cc(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "cost_centers")


def leaf_cost_centers(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Active leaf cost centres with parent code and project and action labels."""
    return hierarchy.leaf_cost_centers(_cc(spark, base_dir), config or JobConfig())


def hierarchy_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every code with the labels of its two prefixes and its parent code."""
    return hierarchy.hierarchy_flatten(_cc(spark, base_dir))


def active_leaf_filter(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Active cost centres whose code has leaf length."""
    return hierarchy.active_leaves(_cc(spark, base_dir), config or JobConfig()).select("company_id", "code", "label")


def distinct_cost_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (code, label, active) triples, company ignored."""
    return hierarchy.distinct_cost_centers(_cc(spark, base_dir))


def path_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each code cut at its first and second dot."""
    return hierarchy.with_prefixes(_cc(spark, base_dir)).select("company_id", "code", "p1", "p2")


def hierarchy_issues(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Hierarchy findings that make report rows drop or double."""
    return hierarchy.hierarchy_issues(_cc(spark, base_dir), config or JobConfig())


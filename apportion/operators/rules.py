"""Project -> apportionment rule table: reading, validation and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.codes import strip_blank


def classify(rows: DataFrame, rules: DataFrame, config: JobConfig) -> DataFrame:
    """Attach each row's rule by exact project name; 'Outra Regra' when none matches or the
    rule is NULL. A repeated rule row repeats the data row, as a relational join does.

    The rule table is dimension-sized: the planner broadcasts it when its measured size is
    under the threshold and shuffles otherwise.
    """
    r = rules.select(F.col("project").alias("_rproject"), F.col("rule").alias("_rule"))
    return (
        rows.join(r, rows.project == r._rproject, "left")
        .withColumn("rule", F.coalesce(F.col("_rule"), F.lit(config.default_rule)))
        .drop("_rproject", "_rule")
    )


def rules_report(rules: DataFrame, config: JobConfig) -> DataFrame:
    """Each distinct (project, rule) pair with its row count and validation flags."""
    pairs = (
        rules.withColumn("rule", F.coalesce(F.col("rule"), F.lit(config.default_rule)))
        .groupBy("project", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    per_project = Window.partitionBy("project")
    return pairs.select(
        "project",
        "rule",
        "n_rows",
        (F.count(F.lit(1)).over(per_project) > 1).alias("conflicting"),
        F.col("rule").isin(*config.known_rules).alias("known"),
    )


def unruled_projects(budget_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Budgeted projects with no exactly matching rule row, with the least rule project that
    equals them after trimming white space and ignoring case."""
    projects = budget_rows.where(F.col("project").isNotNull()).select("project").distinct()
    exact = rules.select(F.col("project").alias("_exact"))
    missing = projects.join(exact, projects.project == exact._exact, "left_anti")
    folded = rules.select(
        F.col("project").alias("_candidate"), F.lower(strip_blank(F.col("project"))).alias("_fold")
    )
    return (
        missing.join(folded, F.lower(strip_blank(missing.project)) == folded._fold, "left")
        .groupBy("project")
        .agg(F.min("_candidate").alias("near_match"))
    )

"""Check of a delivered rule file before a monthly job uses it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.functions.dates import snapshot_matches
from apportion.plans.apportionment import plan_for
from apportion.session import run_folder
from apportion.sources.rules_csv import BROKEN_LINE, read_rule_lines


def rule_file_issues(spark: SparkSession, base_dir: str, rules_csv: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None) -> DataFrame:
    """(project, issue, lines): what is wrong with the file's lines, by project.

    * ``repeated``: two of a project's lines have the same rule; ``conflicting``: it has several rules;
    * ``unknown_rule``: one of its rules is none the job knows;
    * ``not_budgeted``: the month's budget lacks the project; ``missing``: the file lacks a budgeted project;
    * ``not_two_cells``: a line without exactly two cells; its text stands in place of a project.

    Names are compared exactly. An empty rule is the default rule, as in the job.
    """
    plan = plan_for(spark, base_dir, month, config)
    rule = F.coalesce(F.nullif("rule", F.lit("")), F.lit(plan.config.default_rule))
    parsed, folder = read_rule_lines(spark, rules_csv), run_folder(spark, "rule-lines")
    parsed.write.parquet(folder)  # Spark cannot query the broken lines of a CSV file by themselves
    lines = spark.read.schema(parsed.schema).parquet(folder).groupBy(F.coalesce("project", F.lit("")).alias("project"), rule.alias("rule"), BROKEN_LINE).agg(F.count("*").alias("n"))
    budgeted = plan.expense_budget.where(F.col("project").isNotNull() & F.col("action").isNotNull() & snapshot_matches(F.col("snapshot"), month))
    projects = lines.where(F.col(BROKEN_LINE).isNull()).groupBy("project").agg(
        F.sum("n").alias("lines"), (F.max("n") > 1).alias("repeated"), (F.count("*") > 1).alias("conflicting"),
        F.max(~F.col("rule").isin(*plan.config.known_rules)).alias("unknown_rule"))
    compared = projects.join(budgeted.select("project").distinct().withColumn("budgeted", F.lit(True)), "project", "full")
    issues = {
        **{name: F.col(name) for name in ("repeated", "conflicting", "unknown_rule")},
        "not_budgeted": F.col("budgeted").isNull(), "missing": F.col("lines").isNull(),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(name)) for name, holds in issues.items())))
    broken = lines.where(F.col(BROKEN_LINE).isNotNull()).groupBy(F.col(BROKEN_LINE).alias("project")).agg(
        F.lit("not_two_cells").alias("issue"), F.sum("n").alias("lines"))
    return compared.select("project", F.explode(found).alias("issue"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")).union(broken)

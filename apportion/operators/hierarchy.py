"""Cost-centre hierarchy: coded paths ``PPPPP.AAAAAA.UUU`` flattened by prefix self-joins.

The hierarchy has a fixed depth of three, so two equi-joins on (company, prefix)
replace any recursive walk. The table is dimension-sized; the planner
broadcasts it when its measured size is under the broadcast threshold and
falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.functions.codes import dot_count, flag_is, parent_code, path_prefix, trimmed_length


def with_prefixes(cost_centers: DataFrame) -> DataFrame:
    return cost_centers.withColumn("p1", path_prefix(F.col("code"), 1)).withColumn(
        "p2", path_prefix(F.col("code"), 2)
    )


def attach_ancestors(nodes: DataFrame, cost_centers: DataFrame) -> DataFrame:
    """Add ``project`` (label of code p1), ``cc_parent`` and ``action`` (code and label of
    code p2), looked up in the same company; NULLs when the ancestor row is missing.

    (company_id, code) identifies a cost-centre row, so neither join fans out.
    """
    keyed = with_prefixes(nodes)
    projects = cost_centers.select(
        F.col("company_id").alias("_pc"), F.col("code").alias("_p1"), F.col("label").alias("project")
    )
    actions = cost_centers.select(
        F.col("company_id").alias("_ac"), F.col("code").alias("cc_parent"), F.col("label").alias("action")
    )
    return (
        keyed.join(projects, (keyed.company_id == projects._pc) & (keyed.p1 == projects._p1), "left")
        .join(actions, (keyed.company_id == actions._ac) & (keyed.p2 == actions.cc_parent), "left")
        .drop("_pc", "_p1", "_ac")
    )


def hierarchy_flatten(cost_centers: DataFrame) -> DataFrame:
    """Every row with its project label, parent code and action label."""
    return attach_ancestors(cost_centers, cost_centers).select("company_id", "code", "project", "cc_parent", "action")


def active_leaves(cost_centers: DataFrame, config: JobConfig) -> DataFrame:
    """Active rows whose code, without trailing blanks, has leaf length."""
    return cost_centers.where(
        (trimmed_length(F.col("code")) == config.leaf_code_length) & flag_is(F.col("active"), "t")
    )


def leaf_cost_centers(cost_centers: DataFrame, config: JobConfig) -> DataFrame:
    """Distinct active leaves with their parent code and project and action labels.
    Ancestors are looked up among all rows, active or not."""
    return (
        attach_ancestors(active_leaves(cost_centers, config), cost_centers)
        .select(F.col("code").alias("cc"), "cc_parent", "action", "project", F.col("label").alias("unit"))
        .distinct()
    )


def distinct_cost_centers(cost_centers: DataFrame) -> DataFrame:
    return cost_centers.select("code", "label", "active").distinct()


def hierarchy_issues(cost_centers: DataFrame, config: JobConfig) -> DataFrame:
    """Data-quality findings that make report rows drop or double.

    bad_flag: active flag neither t nor f; bad_length: a three-level code without leaf
    length; orphan: a dotted code without its parent row; inactive_parent: an active
    leaf under an inactive parent; multi_company: a code held by several companies.
    """
    nodes = cost_centers.withColumn("_parent", parent_code(F.col("code")))
    parents = cost_centers.select(
        F.col("company_id").alias("_pc"), F.col("code").alias("_pcode"), F.col("active").alias("_pactive")
    ).withColumn("_has_parent", F.lit(True))
    joined = nodes.join(
        parents, (nodes.company_id == parents._pc) & (nodes._parent == parents._pcode), "left"
    )
    companies = cost_centers.groupBy(F.col("code").alias("_mcode")).agg(
        F.countDistinct("company_id").alias("_companies")
    )
    joined = joined.join(companies, joined.code == companies._mcode, "left")
    is_leaf = (trimmed_length(F.col("code")) == config.leaf_code_length) & flag_is(F.col("active"), "t")
    checks = {
        "bad_flag": ~(flag_is(F.col("active"), "t") | flag_is(F.col("active"), "f")),
        "bad_length": (dot_count(F.col("code")) == 2)
        & (trimmed_length(F.col("code")) != config.leaf_code_length),
        "orphan": F.col("code").contains(".") & F.col("_has_parent").isNull(),
        "inactive_parent": is_leaf & F.col("_has_parent").isNotNull() & ~flag_is(F.col("_pactive"), "t"),
        "multi_company": F.col("_companies") > 1,
    }
    found = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return (
        joined.select("company_id", "code", F.explode(F.array_compact(found)).alias("issue"))
        .distinct()
    )

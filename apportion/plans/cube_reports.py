"""Named reads of the budget cube, each a function of (spark, base_dir).

All of them start from the sliced facts: the entity and period predicates are
pushed into the Parquet scan, and only the referenced columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.config import DEFAULT_MONTH, MONTH_ABBREVIATIONS, JobConfig
from apportion.functions.dates import month_abbreviation as month_caption
from apportion.functions.dates import snapshot_matches
from apportion.functions.numeric import money, money_sum, money_sum_or_zero, safe_ratio
from apportion.operators import cube
from apportion.session import run_folder
from apportion.sources.tables import read_table


def _slice(spark: SparkSession, base_dir: str, config: JobConfig | None) -> DataFrame:
    return cube.slice_cube(read_table(spark, base_dir, "cube_fact"), config or JobConfig())


def revenue_budget(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Positive budgeted revenue by plan snapshot, project and revenue nature."""
    return cube.revenue_budget(_slice(spark, base_dir, config))


def revenue_actual(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Positive executed revenue by plan snapshot, project and revenue nature."""
    return cube.revenue_actual(_slice(spark, base_dir, config))


def expense_budget(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Budgeted expense by plan snapshot, project and action, zero and negative totals kept."""
    return cube.expense_budget(_slice(spark, base_dir, config))


def plan_ratio(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Levy-funded actual expense, budgeted revenue, planned expense and revenue/plan ratio
    by snapshot, project and calendar month."""
    config = config or JobConfig()
    return cube.plan_ratio(cube.slice_with_period(read_table(spark, base_dir, "cube_fact"), config))


def project_in_list(
    spark: SparkSession, base_dir: str, projects: list[str] | None = None, config: JobConfig | None = None
) -> DataFrame:
    """Plan-ratio rows of listed projects (exact names). Without a list, the audit projects of
    the configuration, or else the projects of the carrier-override table."""
    ratio = plan_ratio(spark, base_dir, config)
    listed = audit_projects(spark, base_dir, projects, config)
    return ratio.join(listed, ratio.project == listed._listed, "left_semi")


def audit_projects(
    spark: SparkSession, base_dir: str, projects: list[str] | None, config: JobConfig | None
) -> DataFrame:
    """One-column frame ``_listed`` of audit project names: the given list, else the
    configured audit projects, else the projects of the carrier-override table."""
    config = config or JobConfig()
    names = projects if projects is not None else config.audit_projects
    if names is not None:
        return spark.createDataFrame([(p,) for p in names], "_listed string")
    return read_table(spark, base_dir, "carrier_overrides").select(F.col("project").alias("_listed")).distinct()


def cube_slicer(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Cube facts of one entity and an inclusive period range."""
    return _slice(spark, base_dir, config)


def cube_query(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Generic cube read: every measure summed by snapshot, project and nature under the
    slicer, keeping cells where any measure has a value."""
    return cube.cube_query(
        _slice(spark, base_dir, config),
        ["snapshot", "project", "nature_code", "nature"],
        {m: money_sum(F.col(m)) for m in cube.MEASURES},
    )


def nonempty_crossjoin(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Snapshot x project x nature tuples of the slice that hold a revenue-budget value."""
    return cube.nonempty_tuples(
        _slice(spark, base_dir, config), ["snapshot", "project", "nature_code", "nature"], "revenue_budget"
    )


def nonempty_snapshots(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Plan snapshots of the slice that hold any budgeted expense."""
    return cube.nonempty_tuples(_slice(spark, base_dir, config), ["snapshot"], "expense_budget")


def safe_ratio_by_project(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Per project, budgeted revenue over planned expense across the slice."""
    sums = _slice(spark, base_dir, config).groupBy("project").agg(
        money_sum(F.col("revenue_budget")).alias("revenue_budget"),
        money_sum(F.col("expense_plan")).alias("expense_plan"),
    )
    return sums.withColumn("ratio", safe_ratio(F.col("revenue_budget"), F.col("expense_plan")))


def month_abbreviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct cube period with its month number and Portuguese caption."""
    periods = read_table(spark, base_dir, "cube_fact").select("period").distinct()
    month = (F.col("period") % 100).cast("int")
    return periods.select("period", month.alias("month"), month_caption(month).alias("abbreviation"))


def snapshot_month_filter(spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Cube facts whose snapshot caption names the month."""
    facts = read_table(spark, base_dir, "cube_fact")
    return facts.where(snapshot_matches(F.col("snapshot"), month)).select("fact_id", "snapshot")


def month_nonzero_share(
    spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None
) -> DataFrame:
    """A month's non-zero budgeted revenue lines with each line's percentage of its project.

    The project totals are written first. The planner then knows their size when it plans the join, and
    sends them to the fact lines instead of shuffling those, unless the totals are large themselves.
    """
    config = config or JobConfig()
    facts = read_table(spark, base_dir, "cube_fact")
    lines = facts.where(
        cube.slicer(config.entity_id, config.first_period, config.last_period)
        & snapshot_matches(F.col("snapshot"), month)
        & F.col("revenue_budget").isNotNull()
        & (F.col("revenue_budget") != 0)
    ).select("fact_id", "project", "revenue_budget")
    totals, folder = project_totals(lines, "revenue_budget"), run_folder(spark, "project-totals")
    totals.write.parquet(folder)
    return share_of_project(lines, "revenue_budget", spark.read.schema(totals.schema).parquet(folder))


def project_totals(rows: DataFrame, value: str) -> DataFrame:
    """Sum per project, partially computed per task, so a hot project costs no more than any other."""
    return rows.groupBy(F.col("project").alias("_project")).agg(F.sum(value).alias("_total"))


def share_of_project(rows: DataFrame, value: str, totals: DataFrame) -> DataFrame:
    """pct = 100 x value / project total."""
    return rows.join(totals, F.col("project").eqNullSafe(F.col("_project")), "left").select(
        *rows.columns,
        safe_ratio(F.col(value).cast("double") * 100, F.col("_total")).alias("pct"),
    )


def percent_of_project(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """Each budgeted revenue cell's percentage of its project's total."""
    cells = revenue_budget(spark, base_dir, config)
    return share_of_project(cells, "revenue_budget", project_totals(cells, "revenue_budget"))


def revenue_execution(
    spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None
) -> DataFrame:
    """Per project and nature, the month's budgeted versus executed revenue."""
    facts = _slice(spark, base_dir, config).where(snapshot_matches(F.col("snapshot"), month))
    budget = cube.revenue_budget(facts).select(
        "project", "nature_code", "nature", F.col("revenue_budget").alias("budget"), F.lit(None).cast("decimal(18,2)").alias("actual")
    )
    actual = cube.revenue_actual(facts).select(
        "project", "nature_code", "nature", F.lit(None).cast("decimal(18,2)").alias("budget"), F.col("revenue_actual").alias("actual")
    )
    both = budget.unionByName(actual).groupBy("project", "nature_code", "nature").agg(
        money_sum_or_zero(F.col("budget")).alias("budget"), money_sum_or_zero(F.col("actual")).alias("actual")
    )
    return both.withColumn("execution", safe_ratio(F.col("actual"), F.col("budget")))


def snapshot_drift(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """How each action's budgeted expense changes from one plan snapshot to the next.

    Windows are partitioned by (project, action): the input is the expense cube's
    cells, at most one row per snapshot for each action.
    """
    cells = expense_budget(spark, base_dir, config).where(
        F.col("project").isNotNull() & F.col("action").isNotNull()
    )
    parts = F.regexp_extract(F.col("snapshot"), r"^(\d{1,2})/([A-Za-z]{3})$", 0)
    day = F.regexp_extract(F.col("snapshot"), r"^(\d{1,2})/([A-Za-z]{3})$", 1)
    caption = F.lower(F.regexp_extract(F.col("snapshot"), r"^(\d{1,2})/([A-Za-z]{3})$", 2))
    month = F.array_position(F.array(*[F.lit(a.lower()) for a in MONTH_ABBREVIATIONS]), caption)
    dated = cells.where(F.coalesce(parts != "", F.lit(False))).withColumns(
        {"_month": month, "_day": day.cast("int")}
    ).where(F.col("_month") > 0)
    w = Window.partitionBy("project", "action").orderBy("_month", "_day", "snapshot")
    return dated.select(
        "project",
        "action",
        "snapshot",
        F.col("expense_budget").alias("budget"),
        F.lag("snapshot").over(w).alias("prev_snapshot"),
        F.lag("expense_budget").over(w).alias("prev_budget"),
    ).withColumn("change", money(F.col("budget") - F.col("prev_budget")))

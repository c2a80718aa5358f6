"""Structured Streaming jobs over ledger extract files as they arrive.

The source is a folder of extract Parquet files read with the declared schema.
Every query keeps its progress and state in a checkpoint folder, so a restart
resumes where it stopped: file sinks commit each micro-batch exactly once, and
the spend and alert tables are replaced at once from the query's state on every batch.

``run_until_caught_up`` drives a query with ``availableNow``: it processes
everything present and stops, which is how a scheduled incremental job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.functions.codes import code_suffix
from apportion.functions.numeric import money, money_sum_or_zero
from apportion.operators import ledger
from apportion.operators.validation import LEDGER_COLUMNS, REJECT_COLUMNS, rejected_rows, valid_rows, with_checks
from apportion.plans.apportionment import plan_for
from apportion.session import run_folder
from apportion.sinks.tables import child, is_folder, read_version, table_exists, write_version
from apportion.sources.tables import LEDGER_ENTRIES, table_path

SPEND = "cc string, month int, spent decimal(18,2)"
ALERTS = "project string, project_budget decimal(18,2), first_batch int, spent decimal(18,2)"


def extract_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Ledger extract files under ``folder`` as a stream (declared schema, no inference)."""
    reader = spark.readStream.schema(LEDGER_ENTRIES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def spend_stream(rows: DataFrame, out_dir: str, config: JobConfig | None = None) -> StreamingQuery:
    """Keep per (cc, month) the year's expense up to date.

    The aggregation state holds one row per (cost centre, month): bounded by the
    hierarchy, not by the ledger. Each micro-batch rewrites the result table from that
    state; rows count whenever they arrive, so late postings are never lost.
    """
    config = config or JobConfig()
    expenses = ledger.year_expenses(rows, config).select(
        code_suffix(F.col("mgmt_code"), config.cc_key_length).alias("cc"),
        ledger.month_of(F.col("entry_date")).alias("month"),
        "amount",
    )
    totals = expenses.groupBy("cc", "month").agg(money_sum_or_zero(F.col("amount")).alias("spent"))
    target = child(out_dir, "spend")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, target)

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", child(out_dir, "_checkpoint_spend"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def dedup_stream(rows: DataFrame, out_dir: str, keep_keys_for: str | None = None) -> StreamingQuery:
    """Append each distinct (entry_id, batch_id) row once, however late a repeat arrives.

    The seen keys live in the checkpointed state store (RocksDB when configured), so a
    restart emits nothing twice. Without a watermark the state keeps every key: that is
    what dropping a repeat of any age requires. ``keep_keys_for`` (e.g. ``"30 days"``)
    bounds the state instead: keys are forgotten once ``posted_at`` has moved that far
    past them, so only repeats delivered within that window are dropped.
    """
    if keep_keys_for:
        distinct = rows.withWatermark("posted_at", keep_keys_for).dropDuplicatesWithinWatermark(
            ["entry_id", "batch_id"]
        )
    else:
        distinct = rows.dropDuplicates(["entry_id", "batch_id"])
    return (
        distinct.writeStream.format("parquet")
        .option("checkpointLocation", child(out_dir, "_checkpoint_dedup"))
        .trigger(availableNow=True)
        .start(child(out_dir, "rows"))
    )


def ingest_stream(rows: DataFrame, out_dir: str, config: JobConfig | None = None) -> list[StreamingQuery]:
    """Validate rows as they arrive: valid rows to the ledger (partitioned by accounting
    month), invalid rows with their reason to the quarantine. Two file sinks, each with its
    own checkpoint, so each output is exactly once."""
    config = config or JobConfig()
    checked = with_checks(rows, config)
    valid = (
        valid_rows(checked, config)
        .writeStream.format("parquet")
        .partitionBy("entry_month")
        .option("checkpointLocation", child(out_dir, "_checkpoint_ledger"))
        .trigger(availableNow=True)
        .start(child(out_dir, "ledger"))
    )
    rejected = (
        rejected_rows(checked)
        .writeStream.format("parquet")
        .option("checkpointLocation", child(out_dir, "_checkpoint_quarantine"))
        .trigger(availableNow=True)
        .start(child(out_dir, "quarantine"))
    )
    return [valid, rejected]


def _source(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger table as a stream, whether it is one file or a folder of part files."""
    path = table_path(base_dir, "ledger_entries")
    # A stream reads folders, so a single file is picked out of the folder that holds it.
    return extract_stream(spark, path) if is_folder(spark, path) else extract_stream(spark, base_dir, "ledger_entries.parquet")


def ledger_spend_stream(spark: SparkSession, base_dir: str, config: JobConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the spend stream over the extract until caught up and return the result table."""
    out_dir = out_dir or run_folder(spark, "spend-stream")
    run_until_caught_up(spend_stream(_source(spark, base_dir), out_dir, config))
    return read_version(spark, child(out_dir, "spend"), SPEND)


def overrun_stream(rows: DataFrame, budgets: DataFrame, leaves: DataFrame, out_dir: str, config: JobConfig | None = None) -> StreamingQuery:
    """Keep the list of projects whose expense has passed their budget, with the batch that did it.

    The state holds one total per cost centre and delivery batch. Each micro-batch works out all alerts
    again from it, so an earlier batch that arrives late moves an alert back to where it belongs.
    """
    config = config or JobConfig()
    expenses = ledger.year_expenses(rows, config).withColumn("cc", code_suffix(F.col("mgmt_code"), config.cc_key_length))
    totals = expenses.groupBy("cc", "batch_id").agg(money_sum_or_zero(F.col("amount")).alias("spent"))
    owners = leaves.select("project", "cc").distinct()

    def publish(batch: DataFrame, batch_id: int) -> None:
        by_project = batch.where("batch_id is not null").join(owners, "cc").groupBy("project", "batch_id").agg(F.sum("spent").alias("added"))
        so_far = by_project.withColumn("spent", F.sum("added").over(Window.partitionBy("project").orderBy("batch_id")))
        passed = so_far.join(budgets, "project").where("spent > project_budget")
        alerts = passed.groupBy("project", "project_budget").agg(
            F.min("batch_id").alias("first_batch"), money(F.min_by("spent", "batch_id")).alias("spent"))
        write_version(alerts, child(out_dir, "alerts"))

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", child(out_dir, "_checkpoint_overrun"))
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def overrun_alerts(
    spark: SparkSession, base_dir: str, month: int = DEFAULT_MONTH, config: JobConfig | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run the overrun stream against the month's plan until caught up and return the alerts."""
    out_dir = out_dir or run_folder(spark, "overrun-stream")
    plan = plan_for(spark, base_dir, month, config)
    budgets = plan.project_budget_total.select("project", "project_budget").distinct().persist()
    try:
        run_until_caught_up(overrun_stream(_source(spark, base_dir), budgets, plan.leaf_cost_centers, out_dir, config))
    finally:
        budgets.unpersist()
    return read_version(spark, child(out_dir, "alerts"), ALERTS)


def ledger_stream_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the dedup stream over the extract until caught up and return the distinct rows."""
    out_dir = out_dir or run_folder(spark, "dedup-stream")
    run_until_caught_up(dedup_stream(_source(spark, base_dir), out_dir))
    return spark.read.schema(LEDGER_ENTRIES).parquet(child(out_dir, "rows"))


def ledger_stream_ingest(spark: SparkSession, base_dir: str, config: JobConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Run the ingest stream over the extract until caught up and return the ledger table."""
    out_dir = out_dir or run_folder(spark, "ingest-stream")
    for q in ingest_stream(_source(spark, base_dir), out_dir, config):
        run_until_caught_up(q)
    path = child(out_dir, "ledger")
    if not table_exists(spark, path):
        empty = spark.createDataFrame([], LEDGER_ENTRIES)
        return valid_rows(with_checks(empty, config or JobConfig()), config or JobConfig()).select(*LEDGER_COLUMNS)
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def read_stream_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(child(out_dir, "quarantine")).select(*REJECT_COLUMNS)

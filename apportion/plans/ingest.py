"""Loading ledger extract batches: validated ledger, quarantine and the current ledger.

``ingest_batches`` is restartable by batch. A run takes the batches not yet recorded and writes
their rows to folders of its own: valid rows by accounting month, rejects to a quarantine.
Recording its batches is the last step and makes the rows count, so a stopped run is simply
repeated, nothing is appended twice, and a run writes no more than its new batches.

``merge_batches`` upserts batches into a current ledger keyed by entry_id, the greatest batch
winning. The ledger is kept in buckets of entries; a merge reads and writes only the buckets that
its batches touch. Recording them is the last step, so a stopped merge leaves the previous rows in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.config import JobConfig
from apportion.operators.validation import LEDGER_COLUMNS, REJECT_COLUMNS, rejected_rows, valid_rows, with_checks
from apportion.session import run_folder
from apportion.sinks.tables import append_table, buckets_in_force, child, new_run, read_buckets, read_runs, read_written, write_buckets
from apportion.sources.tables import LEDGER_ENTRIES, read_table

BATCHES_DONE = T.StructType([T.StructField("batch_id", T.IntegerType()), T.StructField("run", T.StringType())])


def ingest_batches(spark: SparkSession, raw: DataFrame, out_dir: str, config: JobConfig | None = None) -> None:
    """Validate and load every batch of ``raw`` not yet recorded under ``out_dir``.

    The batches of this run go to folders of their own and count once the run is recorded.
    """
    config = config or JobConfig()
    recorded = child(out_dir, "_batches_done")
    done = read_written(spark, recorded, BATCHES_DONE).select(F.col("batch_id").alias("done"))
    todo = raw.join(done, F.col("batch_id").eqNullSafe(F.col("done")), "left_anti")
    checked = with_checks(todo, config)
    run = new_run()
    valid_rows(checked, config).write.partitionBy("entry_month").parquet(child(out_dir, "ledger", run))
    rejected_rows(checked).write.parquet(child(out_dir, "quarantine", run))
    batches = todo.select("batch_id", F.lit(run).alias("run")).distinct()
    append_table(batches.coalesce(1), recorded)


def _recorded_rows(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    runs = read_written(spark, child(out_dir, "_batches_done"), BATCHES_DONE).select("run").distinct().collect()
    return read_runs(spark, child(out_dir, table), [r.run for r in runs], schema)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The validated ledger; no rows, with its columns, when every row so far was rejected."""
    empty = valid_rows(with_checks(spark.createDataFrame([], LEDGER_ENTRIES), JobConfig()), JobConfig())
    return _recorded_rows(spark, out_dir, "ledger", empty.schema).select(*LEDGER_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected rows with their reason; no rows when every row so far was valid."""
    empty = rejected_rows(with_checks(spark.createDataFrame([], LEDGER_ENTRIES), JobConfig()))
    return _recorded_rows(spark, out_dir, "quarantine", empty.schema).select(*REJECT_COLUMNS)


def ledger_ingest(spark: SparkSession, base_dir: str, config: JobConfig | None = None, out_dir: str | None = None) -> DataFrame:
    """Load the ledger extract into the validated ledger table and return it."""
    out_dir = out_dir or run_folder(spark, "ledger-ingest")
    ingest_batches(spark, read_table(spark, base_dir, "ledger_entries"), out_dir, config)
    return _typed(read_ledger(spark, out_dir))


def ledger_rejects(spark: SparkSession, base_dir: str, config: JobConfig | None = None) -> DataFrame:
    """The quarantine: invalid extract rows with the first failed check."""
    config = config or JobConfig()
    return rejected_rows(with_checks(read_table(spark, base_dir, "ledger_entries"), config))


def _typed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("entry_id").cast("bigint"), F.col("company_id").cast("int"), F.col("entry_date").cast("date"),
        "posted_at", F.col("batch_id").cast("int"), "mgmt_code", "cc", "kind", "amount", "document_no", "memo",
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per entry_id: the row of its greatest batch.

    ``max_by`` over a struct of all columns is an ordinary aggregate with map-side
    partial results, so an entry re-sent many times costs no sort and no hot task.
    Rows equal in (entry_id, batch_id) are copies, so the choice is deterministic.
    """
    others = [c for c in LEDGER_ENTRIES.fieldNames() if c != "entry_id"]
    picked = rows.groupBy("entry_id").agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_row"))
    return picked.select("entry_id", *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_batches(spark: SparkSession, batches: DataFrame, out_dir: str, buckets: int = 64) -> DataFrame:
    """Upsert ``batches`` into the current ledger under ``out_dir``; returns its rows after the merge.

    Entries are spread over ``buckets`` by their id; the number is fixed by a ledger's first merge and best chosen for
    about a gigabyte each. Buckets without an incoming entry keep their files. Replaced files stay for readers still
    busy with them. Merges of one ledger must follow each other.
    """
    incoming = batches.select(*LEDGER_ENTRIES.fieldNames())
    held = buckets_in_force(spark, out_dir)
    bucket = F.pmod(F.hash("entry_id"), F.lit(next(iter(held.values())).buckets if held else buckets))
    touched = {row.bucket for row in incoming.select(bucket.alias("bucket")).distinct().collect()}
    current = read_buckets(spark, out_dir, LEDGER_ENTRIES, [held[number] for number in touched & held.keys()])
    merged = latest_versions(current.unionByName(incoming))
    write_buckets(merged.withColumn("bucket", bucket), out_dir, touched, held, buckets)
    return read_buckets(spark, out_dir, LEDGER_ENTRIES)


def ledger_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert every extract batch into a current ledger and return it."""
    out_dir = out_dir or run_folder(spark, "ledger-merge")
    return merge_batches(spark, read_table(spark, base_dir, "ledger_entries"), out_dir)

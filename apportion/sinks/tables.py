"""Table and report sinks.

A sink never writes an empty result: the previous output stays as it was. Partitioned
replaces touch only the partitions present in the new data (dynamic partition overwrite);
``replace_partition`` replaces one partition even by nothing. Spark removes the old files of an
unpartitioned table before it writes, so tables that must outlive a failed write, or are read
while they are replaced, are kept in versions: ``write_version`` and ``read_version``.
"""

from __future__ import annotations

import os
import uuid
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = 4
VERSIONS = T.StructType([T.StructField("version", T.LongType())])
# Which run wrote a bucket, out of how many buckets, and in which version of the table.
BUCKETS = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("buckets", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("run", T.StringType()),
    ]
)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    check_empty: bool = True,
) -> bool:
    """Replace the table at ``path`` with ``df``; with ``partition_by`` only the partitions
    present in ``df`` are replaced. Returns False, writing nothing, when ``df`` is empty.

    A partitioned replace of an empty frame touches no partition, so callers that do not
    need to know may pass ``check_empty=False`` and save the extra pass over ``df``.
    """
    if check_empty and df.isEmpty():
        return False
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return True


def replace_partition(df: DataFrame, path: str, column: str, value: int, within: list[str] | None = None) -> None:
    """Replace one partition of the table at ``path`` with all of ``df``, even by nothing: rows of
    an earlier run never stay because this one has none. ``within`` divides the partition further,
    and a part that ``df`` lacks goes as well."""
    writer = df.drop(column).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*within or []).parquet(child(path, f"{column}={value}"))


def version_in_force(spark: SparkSession, path: str) -> int:
    """Number of the version that readers of the table at ``path`` see; 0 before the first write."""
    written = read_written(spark, child(path, "_versions"), VERSIONS)
    return written.agg(F.max("version")).first()[0] or 0


def write_version(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` at once: readers see the old rows until all new ones are written.

    Versions take turns in ``TURNS`` folders, so ``df`` may read the version in force, a stopped write leaves
    it untouched, and a reader keeps its files until so many further versions have begun.
    """
    spark = df.sparkSession
    version = version_in_force(spark, path) + 1
    df.write.mode("overwrite").parquet(child(path, f"turn{version % TURNS}"))
    append_table(spark.createDataFrame([(version,)], VERSIONS).coalesce(1), child(path, "_versions"))


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The version in force of the table at ``path``; no rows before the first write."""
    version = version_in_force(spark, path)
    return spark.read.schema(schema).parquet(child(path, f"turn{version % TURNS}")) if version else spark.createDataFrame([], schema)


def new_run() -> str:
    """Name of a folder for one run's rows, which count once the run is recorded beside the table."""
    return f"run={uuid.uuid4().hex}"


def read_runs(spark: SparkSession, path: str, runs: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the recorded ``runs`` of the table at ``path``, with the run's name without ``run=`` as column
    ``run``; what a stopped run left behind is not read."""
    if not runs:
        return spark.createDataFrame([], T.StructType([*schema, T.StructField("run", T.StringType())]))
    return spark.read.schema(schema).option("basePath", path).parquet(*(child(path, run) for run in runs))


def buckets_in_force(spark: SparkSession, path: str) -> dict[int, Row]:
    """The latest record of each bucket of the table at ``path``, by number; none before the first write."""
    recorded = read_written(spark, child(path, "_buckets"), BUCKETS)
    latest = recorded.groupBy("bucket").agg(F.max_by(F.struct(*BUCKETS.fieldNames()), "version").alias("latest"))
    return {row.bucket: row.latest for row in latest.collect()}


def write_buckets(df: DataFrame, path: str, touched: set[int], held: dict[int, Row], buckets: int) -> None:
    """Replace the buckets ``touched`` of the table at ``path`` by ``df``, which has rows for each of them and a column
    ``bucket``; all at once, as they count when their records are written. ``held`` is what was in force before."""
    if not touched:
        return
    run = new_run()
    # A bucket's rows meet in one task, or in several when they are many.
    df.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(child(path, "buckets", run))
    version = 1 + max((row.version for row in held.values()), default=0)
    buckets = next((row.buckets for row in held.values()), buckets)
    append_table(df.sparkSession.createDataFrame([(version, buckets, number, run) for number in touched], BUCKETS).coalesce(1), child(path, "_buckets"))


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, records: list[Row] | None = None) -> DataFrame:
    """Rows of the buckets named by ``records``, by default of all in force."""
    records = list(buckets_in_force(spark, path).values()) if records is None else records
    folders = [child(path, "buckets", row.run, f"bucket={row.bucket}") for row in records]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Blanks at the ends of a text and line breaks inside it are part of the text.
CSV = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report_csv(df: DataFrame, path: str) -> bool:
    """Write a report as CSV with a header row of its column names, in column order,
    replacing a previous export. Nothing is written for an empty report.

    The files are written beside the export and take its place when they are complete, so a failed write
    leaves the old one. The export they replace is kept as ``<path>.replaced-1``, ``-2`` and so on.
    """
    if df.isEmpty():
        return False
    path = path.rstrip("/")
    complete = f"{path}.{uuid.uuid4().hex}"
    df.write.options(**CSV).csv(complete)
    if table_exists(df.sparkSession, path):
        kept = next(name for n in count(1) if not table_exists(df.sparkSession, name := f"{path}.replaced-{n}"))
        rename(df.sparkSession, path, kept)
    rename(df.sparkSession, complete, path)
    return True


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder another name that is still free (Hadoop file system, any scheme)."""
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(new(path), new(new_path)):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV).csv(path)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` read with ``schema``; an empty frame when nothing was ever written."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a written table exists at ``path`` (Hadoop file system, any scheme)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def child(path: str, *parts: str) -> str:
    return os.path.join(path, *parts)

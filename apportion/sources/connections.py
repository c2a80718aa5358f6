"""Named connections that run a whole SQL text and return its rows as a DataFrame.

Three kinds of connection exist:

* ``JdbcConnection``: an external database reached through Spark's JDBC source.
  A whole query is pushed to the database (``query`` option); a table or the result of
  a query can be read in parallel by splitting a column into ranges (``partitionColumn``).
* ``CatalogConnection``: tables registered as temporary views in the Spark session,
  queried with Spark SQL, so the text is planned by Catalyst like any DataFrame.
* ``FolderConnection``: tables kept as files. It and ``JdbcConnection`` also replace whole tables.

Errors raise by default; ``on_error="empty"`` returns an empty DataFrame instead,
for pipelines that must carry on when one source is down.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.sinks.tables import read_version, write_version
from apportion.sources.tables import SCHEMAS, read_table


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    fetch_size: int = 10000

    def run(self, spark: SparkSession, sql: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("fetchsize", self.fetch_size)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader.option("query", sql).load()

    def read_partitioned(
        self, spark: SparkSession, table: str, column: str, lower: str | int, upper: str | int, partitions: int
    ) -> DataFrame:
        """Parallel read of a whole table: ``partitions`` range queries over ``column``."""
        reader = spark.read.format("jdbc").option("url", self.url).option("fetchsize", self.fetch_size)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return (
            reader.option("dbtable", table)
            .option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
            .load()
        )

    def run_in_parts(self, spark: SparkSession, sql: str, column: str, lower: str | int, upper: str | int, parts: int) -> DataFrame:
        """The whole result of ``sql``, read as ``parts`` range queries over one of its columns."""
        return self.read_partitioned(spark, f"({sql}\n) stored", column, lower, upper, parts)


    def replace_table(self, df: DataFrame, table: str) -> None:
        """Replace a whole database table by the rows of ``df``, written in parallel.

        The rows go to a table ``<table>_new`` first, each with its number, and from there to ``table`` in one
        transaction. A part that is written again after a lost executor brings the same numbers again, which the
        last step drops, so ``df`` should come from written files. Other readers see the old rows or the new ones.
        An old table with other columns is made anew.
        """
        columns = ", ".join(f'"{name}"' for name in df.columns)
        self._writer(df.withColumn("row_number", F.monotonically_increasing_id()), f"{table}_new").mode("overwrite").save()
        self._writer(df.limit(0), table).mode("append" if self._columns(df.sparkSession, table) == df.columns else "overwrite").save()
        self._execute(df.sparkSession, [
            f"DELETE FROM {table}",
            f'INSERT INTO {table} ({columns}) SELECT {columns} FROM (SELECT DISTINCT "row_number", {columns} FROM {table}_new) written',
        ])
        self._execute(df.sparkSession, [f"DROP TABLE {table}_new"])

    def read_table(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        """A whole table; its columns get the types of ``schema``."""
        rows = self.run(spark, f"SELECT * FROM {table}")
        return rows.select(*(rows[f.name].cast(f.dataType).alias(f.name) for f in schema))

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        options = self.properties | {"url": self.url, "dbtable": table, "batchsize": str(self.fetch_size)}
        return df.write.format("jdbc").options(**options)

    def _columns(self, spark: SparkSession, table: str) -> list[str]:
        """Columns of a table, none where it does not exist."""
        try:
            return self.run(spark, f"SELECT * FROM {table} WHERE 1 = 0").columns
        except Exception:
            return []

    def _execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run statements in one transaction."""
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for sql in statements:
                connection.createStatement().executeUpdate(sql)
            connection.commit()
        finally:
            connection.close()


@dataclass(frozen=True)
class FolderConnection:
    """Tables kept as folders of files, for sites whose other systems read files instead of a database."""

    folder: str

    def replace_table(self, df: DataFrame, table: str) -> None:
        write_version(df, f"{self.folder}/{table}")

    def read_table(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        return read_version(spark, f"{self.folder}/{table}", schema)


@dataclass(frozen=True)
class CatalogConnection:
    """Tables of a folder registered as session views, queried with Spark SQL."""

    base_dir: str
    tables: tuple[str, ...] = tuple(SCHEMAS)

    def run(self, spark: SparkSession, sql: str) -> DataFrame:
        for name in self.tables:
            read_table(spark, self.base_dir, name).createOrReplaceTempView(name)
        return spark.sql(sql)

    def run_in_parts(self, spark: SparkSession, sql: str, column: str, lower: str | int, upper: str | int, parts: int) -> DataFrame:
        """The whole result of ``sql`` in up to ``parts`` ranges of one of its columns; Spark finds their bounds."""
        return self.run(spark, sql).repartitionByRange(parts, column)


Connection = JdbcConnection | CatalogConnection


def run_sql(
    spark: SparkSession,
    connections: dict[str, Connection],
    connection: str,
    sql: str,
    on_error: str = "raise",
    empty_schema: str = "value string",
) -> DataFrame:
    """Send ``sql`` to the named connection and return its rows."""
    if connection not in connections:
        raise KeyError(f"unknown connection {connection!r}; known: {sorted(connections)}")
    try:
        df = connections[connection].run(spark, sql)
        df.schema  # resolve now, so a bad text fails here rather than at the first action
        return df
    except Exception:
        if on_error == "empty":
            return spark.createDataFrame([], empty_schema)
        raise


"""Sinks replace their target, write nothing for empty input and round-trip the rows."""

import os
from apportion.sinks.tables import read_report_csv, replace_table, table_exists, write_report_csv


def test_replace_and_skip_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    assert replace_table(spark.createDataFrame([(1,), (2,)], "col long"), path)
    assert not replace_table(spark.createDataFrame([], "col long"), path)
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [1, 2]
    assert replace_table(spark.createDataFrame([(3,)], "col long"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [3]


def test_empty_report_writes_nothing(spark, tmp_path):
    path = str(tmp_path / "report")
    assert not write_report_csv(spark.createDataFrame([], "a string"), path)
    assert not table_exists(spark, path)


def test_partition_replace_keeps_other_months(spark, tmp_path):
    path = str(tmp_path / "p")
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "month int, v string"), path, ["month"])
    replace_table(spark.createDataFrame([(2, "c")], "month int, v string"), path, ["month"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("month", "v").collect()) == [(1, "a"), (2, "c")]

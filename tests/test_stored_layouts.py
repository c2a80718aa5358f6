"""Tables stored as a folder of files, results that do not depend on partitioning or the session's
zone, and reruns of writing jobs into a folder that is used again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apportion.config import JobConfig
from apportion.operators import ledger
from apportion.plans import ledger_reports
from apportion.sinks.tables import read_report_csv, read_written, replace_partition, write_report_csv
from apportion.sources.tables import LEDGER_ENTRIES
from apportion.streaming import ledger_stream

from .helpers import TABLES, data_dir


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest tables, each as a folder of several files."""
    base = tmp_path_factory.mktemp("tables")
    for table in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{base}/{table}.parquet")
    return str(base)


@pytest.mark.parametrize("query", [ledger_stream.ledger_spend_stream, ledger_stream.ledger_stream_dedup, ledger_stream.ledger_stream_ingest])
def test_streams_read_a_file_and_a_folder_alike(spark, folder, query):
    one, many = query(spark, data_dir("sf0.001")), query(spark, folder)
    assert one.count() == many.count() > 0
    keys = [c for c in one.columns if c in ("cc", "month", "spent", "entry_id", "batch_id")]
    assert one.select(keys).exceptAll(many.select(keys)).count() == 0


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_positions_are_complete_however_rows_are_partitioned(spark, partitions):
    daily = ledger.daily_expenses(spark.read.schema(LEDGER_ENTRIES).parquet(f"{data_dir('sf0.01')}/ledger_entries.parquet"), JobConfig())
    placed = ledger.with_position(daily.repartition(partitions)).cache()
    rows = sorted(placed.collect(), key=lambda r: r.position)
    placed.unpersist()
    assert [r.position for r in rows] == list(range(1, daily.count() + 1))
    keys = [(r.entry_date, r.cc is None, [-ord(c) for c in r.cc or ""]) for r in rows]
    assert keys == sorted(keys)


def entry(number, code, posted, amount, day="2025-01-31"):
    return (number, 1, day, posted, 20250201, code, "DESPESA", amount, "doc", "memo")


def test_late_postings_and_lost_spend_by_hand(spark, tmp_path):
    from decimal import Decimal

    active, inactive, unknown = "00001.000001.001", "00001.000001.002", "00009.000009.009"
    at = lambda hour, minute: dt.datetime(2025, 2, 4 if hour else 5, hour, minute)
    rows = [entry(1, f"9.{active}", at(23, 59), Decimal(5)), entry(2, f"9.{active}", at(0, 0), Decimal(7)),
            entry(3, f"9.{inactive}", at(23, 0), Decimal(11)), entry(4, f"9.{unknown}", at(23, 0), Decimal(13))]
    types = LEDGER_ENTRIES.simpleString()[7:-1].replace("posted_at:timestamp", "posted_at:timestamp_ntz").replace(":", " ")
    spark.createDataFrame(rows, types).write.parquet(f"{tmp_path}/ledger_entries.parquet")
    spark.createDataFrame([(1, active, "A", "T"), (1, inactive, "B", "F")], "company_id int, code string, label string, active string").write.parquet(
        f"{tmp_path}/cost_centers.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            late = {r.cc: (r.on_time, r.late, r.late_rows) for r in ledger_reports.late_postings(spark, str(tmp_path)).collect()}
            assert late[active] == (5, 7, 1) and late[inactive] == (11, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.cc: r.amount for r in ledger_reports.orphan_spend(spark, str(tmp_path)).collect()} == {inactive: 11, unknown: 13}


def test_report_text_keeps_its_blanks_and_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(" a ", "x\ny", 'q"q'), ("b  ", None, ",")], "a string, b string, c string")
    write_report_csv(rows, f"{tmp_path}/report")
    assert sorted(map(str, read_report_csv(spark, f"{tmp_path}/report", rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_a_rerun_without_rows_leaves_none_of_the_old(spark, tmp_path):
    rows = spark.createDataFrame([(1, "old")], "month int, v string")
    for month in (1, 2):
        replace_partition(rows, f"{tmp_path}/t", "month", month)
    replace_partition(rows.limit(0), f"{tmp_path}/t", "month", 1)
    assert [(r.month, r.v) for r in read_written(spark, f"{tmp_path}/t", rows.schema).collect()] == [(2, "old")]

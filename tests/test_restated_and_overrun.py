"""Later ledger batches: what they restate, and which of them passes a project's budget. All rows are made up."""

import datetime as dt
from decimal import Decimal

from apportion.config import JobConfig
from apportion.plans.restatement import spend_per_ledger
from apportion.sinks.tables import read_version, write_version
from apportion.sources.tables import LEDGER_ENTRIES
from apportion.streaming import ledger_stream as ST


def _row(entry, batch, amount, posted=dt.datetime(2025, 1, 20), day="2025-01-15"):
    return (entry, 1, day, posted, batch, "cc", "despesa", Decimal(amount), None, None)


def test_a_correction_after_the_close_changes_later_closes_only(spark):
    first, corrected = _row(1, 1, 10), _row(1, 2, 7, dt.datetime(2025, 3, 5))
    no_time, next_year = _row(2, 1, 100, None), _row(3, 1, 1000, dt.datetime(2026, 1, 5))
    rows = spark.createDataFrame([first, first, corrected, no_time, next_year], LEDGER_ENTRIES)
    got = {r.month: (r.closing, r.reported, r.current) for r in spend_per_ledger(rows, JobConfig()).collect()}
    assert got == {m: (10 if m < 3 else 7, 1127, 1107) for m in range(1, 13)}


def test_an_earlier_batch_that_arrives_late_moves_the_alert(spark, tmp_path):
    budgets = spark.createDataFrame([("p", Decimal(10)), ("q", Decimal(99))], "project string, project_budget decimal(18,2)")
    leaves = spark.createDataFrame([("p", "cc"), ("p", "cc"), ("q", "cc")], "project string, cc string")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    seen = []
    for batch, amount in ((2, 12), (1, 11), (3, -20)):
        spark.createDataFrame([_row(batch, batch, amount)], LEDGER_ENTRIES).write.mode("append").parquet(landing)
        ST.run_until_caught_up(ST.overrun_stream(ST.extract_stream(spark, landing), budgets, leaves, out))
        seen.append([tuple(r) for r in read_version(spark, f"{out}/alerts", ST.ALERTS).collect()])
    assert seen == [[("p", 10, 2, 12)], [("p", 10, 1, 11)], [("p", 10, 1, 11)]]


def test_a_failed_write_leaves_the_version_in_force(spark, tmp_path):
    path = str(tmp_path / "table")
    for n in (1, 2, 3):
        write_version(spark.createDataFrame([(n,)], "n int"), path)
        try:
            write_version(spark.range(1).selectExpr("raise_error('stopped') as n"), path)
        except Exception as error:
            assert "stopped" in str(error)
        assert [r.n for r in read_version(spark, path, "n int").collect()] == [n]

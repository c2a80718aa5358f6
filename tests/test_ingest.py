"""Ledger loading: every row lands once, restarts and regroupings change nothing."""

import pytest
from pyspark.sql import functions as F

from apportion.plans import ingest as I
from apportion.sources.tables import read_table

from .helpers import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_row_lands_once(spark):
    base = data_dir("odd")
    raw = read_table(spark, base, "ledger_entries")
    assert I.ledger_ingest(spark, base).count() + I.ledger_rejects(spark, base).count() == raw.count()


def test_ingest_in_two_runs_equals_one_run(spark, tmp_path):
    base = data_dir("odd")
    raw = read_table(spark, base, "ledger_entries")
    cut = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    out = str(tmp_path / "two")
    I.ingest_batches(spark, raw.where(F.col("batch_id") <= cut), out)
    I.ingest_batches(spark, raw, out)
    I.ingest_batches(spark, raw, out)  # a replay after everything is done
    assert _same(I._typed(I.read_ledger(spark, out)), I.ledger_ingest(spark, base))
    assert _same(I.read_quarantine(spark, out), I.ledger_rejects(spark, base))


def test_merge_is_order_free_and_idempotent(spark, tmp_path):
    base = data_dir("odd")
    raw = read_table(spark, base, "ledger_entries")
    cut = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
    late, early = raw.where(F.col("batch_id") > cut), raw.where(F.col("batch_id") <= cut)
    out = str(tmp_path / "merge")
    I.merge_batches(spark, late, out)
    I.merge_batches(spark, early, out)
    merged = I.merge_batches(spark, late, out)
    assert _same(merged, I.ledger_merge(spark, base))
    assert merged.groupBy("entry_id").count().where("count > 1").count() == 0


def test_a_small_merge_leaves_other_buckets_in_place(spark, tmp_path):
    raw = read_table(spark, data_dir("odd"), "ledger_entries")
    out = str(tmp_path / "buckets")
    before = I.merge_batches(spark, raw, out, buckets=16)
    files, old = set(before.inputFiles()), before.collect()
    one = before.where("entry_id is not null").orderBy("entry_id").limit(1)
    later = one.withColumn("batch_id", F.lit(99_999_999)).withColumn("memo", F.lit("corrected"))
    after = I.merge_batches(spark, later, out, buckets=99)  # the number of buckets stays
    assert len(files & set(after.inputFiles())) >= len(files) - 2 and set(after.inputFiles()) != files
    changed = later.collect()[0]
    assert {r for r in after.collect()} == {r for r in old if r.entry_id != changed.entry_id} | {changed}
    assert len(before.collect()) == len(old)  # a reader of the ledger before the merge keeps its rows


def test_a_stopped_or_empty_merge_changes_nothing(spark, tmp_path):
    raw = read_table(spark, data_dir("odd"), "ledger_entries")
    out = str(tmp_path / "stopped")
    assert I.merge_batches(spark, raw.limit(0), out).count() == 0
    before = I.merge_batches(spark, raw, out)
    fails = raw.withColumn("memo", F.raise_error(F.lit("a failure made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        I.merge_batches(spark, fails, out)
    assert _same(I.merge_batches(spark, raw.limit(0), out), before)

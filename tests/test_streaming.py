"""Streaming jobs: the final result does not depend on how rows arrive or on restarts."""

import os

from pyspark.sql import functions as F

from apportion.plans import ingest as I
from apportion.sinks.tables import read_version
from apportion.streaming import ledger_stream as ST
from apportion.sources.tables import read_table

from .helpers import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arrivals(spark, base, folder, parts):
    raw = read_table(spark, base, "ledger_entries").withColumn("_part", F.abs(F.hash("entry_id", "batch_id")) % parts)
    for p in range(parts):
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"arrival={p:02d}"))
    return raw


def test_spend_stream_survives_restart(spark, tmp_path):
    base = data_dir("odd")
    land = str(tmp_path / "land")
    os.makedirs(land)
    raw = _arrivals(spark, base, str(tmp_path / "staged"), 3)
    out = str(tmp_path / "out")
    import shutil

    staged = sorted(os.listdir(tmp_path / "staged"))
    shutil.copytree(tmp_path / "staged" / staged[0], os.path.join(land, staged[0]))
    ST.run_until_caught_up(ST.spend_stream(ST.extract_stream(spark, land, "*.parquet"), out))
    for name in staged[1:]:
        shutil.copytree(tmp_path / "staged" / name, os.path.join(land, name))
    ST.run_until_caught_up(ST.spend_stream(ST.extract_stream(spark, land, "*.parquet", files_per_batch=1), out))
    got = read_version(spark, os.path.join(out, "spend"), ST.SPEND)
    want = ST.ledger_spend_stream(spark, base)
    assert raw.count() > 0 and _same(got.select("cc", "month", "spent"), want)


def test_dedup_and_ingest_streams_match_batch(spark, tmp_path):
    base = data_dir("odd")
    land = str(tmp_path / "land")
    _arrivals(spark, base, land, 4)
    out = str(tmp_path / "out")
    ST.run_until_caught_up(ST.dedup_stream(ST.extract_stream(spark, land, "*.parquet", files_per_batch=1), out))
    ST.run_until_caught_up(ST.dedup_stream(ST.extract_stream(spark, land, "*.parquet"), out))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    assert _same(rows.select(*read_table(spark, base, "ledger_entries").columns),
                 read_table(spark, base, "ledger_entries").distinct())
    for q in ST.ingest_stream(ST.extract_stream(spark, land, "*.parquet", files_per_batch=2), out):
        ST.run_until_caught_up(q)
    ledger = spark.read.parquet(os.path.join(out, "ledger")).select(*I.LEDGER_COLUMNS)
    assert _same(I._typed(ledger), I.ledger_ingest(spark, base))
    assert _same(ST.read_stream_quarantine(spark, out), I.ledger_rejects(spark, base))


def test_bounded_dedup_drops_repeats_within_window(spark, tmp_path):
    base = data_dir("sf0.001")
    land = str(tmp_path / "land")
    _arrivals(spark, base, land, 2)
    out = str(tmp_path / "out")
    ST.run_until_caught_up(ST.dedup_stream(ST.extract_stream(spark, land, "*.parquet"), out, keep_keys_for="400 days"))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    raw = read_table(spark, base, "ledger_entries")
    assert _same(rows.select(*raw.columns), raw.distinct())

"""Approximate aggregates within their stated error; named datasets and SQL sources."""

import pytest
from pyspark.sql import functions as F

from apportion.plans import catalog_reports as S
from apportion.plans import ledger_reports as L
from apportion.sources.connections import CatalogConnection, run_sql

from .helpers import data_dir


def test_percentiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    approx = {r["cc"]: r for r in L.approx_spend_percentiles(spark, base).collect()}
    daily = L.ledger_expenses(spark, base).where(F.col("cc").isNotNull() & F.col("amount").isNotNull())
    values = {r["cc"]: sorted(float(v) for v in r["v"]) for r in daily.groupBy("cc").agg(F.collect_list("amount").alias("v")).collect()}
    assert approx.keys() == values.keys()
    for cc, vs in values.items():
        n = len(vs)
        assert approx[cc]["days"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            got = approx[cc][col]
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (cc, col, got)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (cc, col)


def test_distinct_count_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = {
        r["month"]: r["n"]
        for r in L.ledger_expenses(spark, base).where(F.col("cc").isNotNull())
        .groupBy(F.month("entry_date").alias("month")).agg(F.countDistinct("cc").alias("n")).collect()
    }
    approx = {r["month"]: r["cost_centers"] for r in L.approx_distinct_cost_centers(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(approx[m] - n) <= 0.05 * n


def test_sql_source_errors(spark):
    base = data_dir("sf0.001")
    conns = {"lake": CatalogConnection(base)}
    with pytest.raises(KeyError):
        run_sql(spark, conns, "elsewhere", "SELECT 1")
    with pytest.raises(Exception):
        run_sql(spark, conns, "lake", "SELECT no_column FROM cost_centers")
    assert run_sql(spark, conns, "lake", "SELECT no_column FROM cost_centers", on_error="empty").count() == 0

"""Laws the monthly plan must keep, checked on the test tables, and the shape of its plan."""

import pytest
from pyspark.sql import functions as F

from apportion.plans import apportionment as A
from apportion.plans import ledger_reports as L
from apportion.plans.monthly import MonthlyPlan
from apportion.sources.tables import load_inputs

from .helpers import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return data_dir(request.param)


def test_masked_columns_sum_to_project_total_times_carriers(spark, base):
    plan = MonthlyPlan(load_inputs(spark, base), [6])
    rows = plan.unmasked_base
    masked = plan.apportionment_base.drop("month")
    carriers = rows.groupBy("project").agg(
        F.sum(F.col("is_carrier").cast("int")).alias("n"), F.first("project_revenue").alias("rev"),
        F.first("project_spent_ytd").alias("ytd"))
    sums = masked.groupBy("project").agg(F.sum("project_revenue").alias("srev"), F.sum("project_spent_ytd").alias("sytd"))
    for r in carriers.join(sums, "project").collect():
        if r["rev"] is not None:
            assert float(r["srev"] or 0) == pytest.approx(float(r["rev"]) * r["n"])
        assert float(r["sytd"]) == pytest.approx(float(r["ytd"]) * r["n"])


def test_project_without_override_has_one_carrier(spark, base):
    overridden = {r["project"] for r in load_inputs(spark, base).carrier_overrides.collect()}
    checks = A.carrier_check(spark, base).collect()
    assert checks
    for r in checks:
        if r["project"] not in overridden:
            assert r["carriers"] == 1 and r["status"] == "ok"


def test_january_month_spend_equals_ytd(spark, base):
    rows = L.spend_by_cost_center(spark, base, month=1).collect()
    assert rows and all(r["spent_month"] == r["spent_ytd"] for r in rows)


def test_year_to_date_filter_grows_with_month(spark, base):
    counts = [L.year_to_date_filter(spark, base, month=m).count() for m in (5, 6, 12)]
    assert counts[0] <= counts[1] <= counts[2] == L.ledger_expenses(spark, base).count()


def test_report_is_subset_of_apportionment_and_keeps_laws(spark, base):
    report = A.monthly_report(spark, base)
    assert report.where(F.col("rule") == "Outra Regra").count() == 0
    assert report.where(F.col("apportioned_ytd") == 0).count() == 0
    assert report.exceptAll(A.apportionment(spark, base)).count() == 0


def test_repartitioned_inputs_give_same_report(spark, base, tmp_path):
    import shutil

    from .helpers import TABLES

    spread = tmp_path / "spread"
    for t in TABLES:
        spark.read.parquet(f"{base}/{t}.parquet").repartition(7).write.parquet(str(spread / f"{t}.parquet"))
    a = A.monthly_report(spark, base)
    b = A.monthly_report(spark, str(spread))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    shutil.rmtree(spread)


def test_plan_has_no_python_udf_or_cartesian_product(spark, base):
    report = A.monthly_report(spark, base)
    report.collect()  # joins are chosen from measured sizes while the plan runs
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(entity_id), IsNotNull(period), EqualTo(entity_id,26)" in plan


def test_one_pass_year_plan_equals_single_months(spark, base):
    year = MonthlyPlan(load_inputs(spark, base), [2, 6]).monthly_report
    for m in (2, 6):
        one = A.monthly_report(spark, base, month=m)
        part = year.where(F.col("month") == m).drop("month")
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_ledger_sort_positions_are_gapless_and_ordered(spark, base):
    rows = L.ledger_sort(spark, base).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["entry_date"], r["cc"]) for r in rows]
    for (d1, c1), (d2, c2) in zip(keys, keys[1:]):
        assert d1 < d2 or (d1 == d2 and (c2 is None or (c1 is not None and c1 > c2)))


def test_single_month_spend_paths_agree(spark, base):
    from apportion.config import JobConfig
    from apportion.operators import ledger

    raw = load_inputs(spark, base).ledger_entries
    cfg = JobConfig()
    for m in (1, 6, 12):
        direct = ledger.spend_for_month_from_rows(ledger.year_expenses(raw, cfg), m, cfg.cc_key_length)
        stepped = ledger.spend_for_months(ledger.daily_expenses(raw, cfg), [m])
        assert direct.exceptAll(stepped).count() == 0 and stepped.exceptAll(direct).count() == 0


def test_months_outside_range(spark, base):
    from apportion.plans import cube_reports as C

    for bad in (0, 13, 99):
        out = C.snapshot_month_filter(spark, base, month=bad)
        assert out.columns == ["fact_id", "snapshot"] and out.count() == 0
        with pytest.raises(ValueError):
            A.monthly_report(spark, base, month=bad)
        with pytest.raises(ValueError):
            A.apportionment(spark, base, month=bad)

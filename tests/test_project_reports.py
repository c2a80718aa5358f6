"""Spellings of project names, totals of traced expense, and a rule file with difficult names."""

from pyspark.sql import functions as F

from apportion.plans import project_reports as R
from apportion.plans.ledger_reports import ledger_expenses

from .helpers import data_dir


def test_names_that_differ_in_blanks_and_case_share_a_spelling(spark, tmp_path):
    for table in ("cube_fact", "cost_centers", "ledger_entries", "carrier_overrides"):
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    names = ["Água Viva", " água viva ", "AGUA VIVA.", "Outro", "Outro", None]
    spark.createDataFrame([(n, "x") for n in names], "project string, rule string").write.parquet(f"{tmp_path}/project_rules.parquet")
    rows = {r.project: r for r in R.project_spellings(spark, str(tmp_path)).collect()}
    assert {n: (r.folded, r.spellings) for n, r in rows.items()} == {
        "Água Viva": ("agua viva", 3), " água viva ": ("agua viva", 3), "AGUA VIVA.": ("agua viva", 3), "Outro": ("outro", 1)}
    assert all(r.in_rules and not (r.in_budget or r.in_hierarchy or r.in_overrides) for r in rows.values())


def test_every_name_is_in_some_place(spark):
    rows = R.project_spellings(spark, data_dir("odd"))
    assert rows.count() == rows.select("project").distinct().count() > 0
    assert rows.where(~(F.col("in_budget") | F.col("in_hierarchy") | F.col("in_rules") | F.col("in_overrides"))).count() == 0


def test_traced_expense_adds_up_and_totals_are_written(spark, tmp_path):
    base = data_dir("odd")
    traced = R.spend_trace(spark, base, 12, out_dir=str(tmp_path))
    whole = ledger_expenses(spark, base).agg(F.sum("amount")).first()[0]
    assert traced.agg(F.sum("spent_ytd")).first()[0] == whole
    assert spark.read.parquet(f"{tmp_path}/fates").agg(F.sum("spent_ytd")).first()[0] == whole

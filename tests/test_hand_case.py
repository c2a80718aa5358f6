"""The monthly report on a hand-computed case of seven projects (February 2025)."""

import pytest

from apportion.plans import apportionment as A

from .fixtures import CODE, hand_case_tables, write_tables


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), hand_case_tables())


EXPECTED = {
    # (project, cc): (coverage, project_spent_month, project_spent_ytd, apportioned_month, apportioned_ytd)
    ("prj1", "c11"): (0.8, 100, 200, 80.0, 160.0),
    ("prj2", "c21"): (2.0, 40, 40, 0.0, 500.0),
    ("prj3", "c31"): (1.0, 70, 70, None, None),
    ("prj3", "c32"): (1.0, 0, 0, None, None),
    ("prj5", "c51"): (None, 10, 10, None, None),
    ("prj5", "c52"): (None, 0, 0, None, None),
    ("prj6", "c62"): (0.25, 40, 100, 10.0, 25.0),
    ("prj7", "c71"): (None, 5, 5, None, None),
}
NAME = {code: name for name, code in CODE.items()}


def _rows(df):
    out = {}
    for r in df.collect():
        out[(r["project"], NAME.get(r["cc"]))] = (
            r["coverage"], r["project_spent_month"], r["project_spent_ytd"], r["apportioned_month"], r["apportioned_ytd"]
        )
    return out


def _same(got, want):
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for a, b in zip(g, w):
            assert (a is None and b is None) or (a is not None and b is not None and abs(float(a) - b) < 1e-9), (k, g, w)


def test_report_rows(spark, hand_dir):
    _same(_rows(A.monthly_report(spark, hand_dir, month=2)), EXPECTED)


def test_base_has_twelve_rows(spark, hand_dir):
    assert A.apportionment_base(spark, hand_dir, month=2).count() == 12
    assert A.apportionment(spark, hand_dir, month=2).count() == 12


def test_unbudgeted_action_spend_is_only_in_budget_execution(spark, hand_dir):
    row = A.budget_execution(spark, hand_dir, month=2).where("project = 'prj1'").first()
    assert float(row["spent_ytd"]) == 150 + 30 + 20 + 777
    assert float(row["unbudgeted_spent_ytd"]) == 777


def test_carrier_check_flags_override(spark, hand_dir):
    status = {r["project"]: r["status"] for r in A.carrier_check(spark, hand_dir, month=2).collect()}
    assert status["prj6"] == "ok" and status["prj1"] == "ok"

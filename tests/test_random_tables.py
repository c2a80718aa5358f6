"""Whole-pipeline queries against their SQL statements on randomly generated small tables.

The tables are made up for the test: tiny vocabularies so that joins collide, nulls in
every nullable column, negative and zero amounts, dirty flags, kinds and dates.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from apportion.plans import apportionment as A
from apportion.plans import apportionment_sql as AS
from apportion.plans import hierarchy_reports as H
from apportion.plans import hierarchy_reports_sql as HS
from apportion.plans import ingest as I
from apportion.plans import ingest_sql as IS
from apportion.plans import ledger_reports as L
from apportion.plans import ledger_reports_sql as LS
from apportion.plans.apportionment_sql import month_ctes

from .fixtures import LEVY, AGREEMENTS, write_tables
from .helpers import assert_same_rows, duck

PROJECTS = ["P1", "P2", "P3", "P4", "P1 "]
ACTIONS = ["A1", "A2", "A3"]
UNITS = ["U1", "U2", "HQ"]
NATURES = [(LEVY, "1.1.1.01"), (AGREEMENTS, "1.1.1.02"), ("Outra Natureza, Ltda.", "1.1.9.99")]
SNAPSHOTS = ["01/Jun", "15/Jun", "01/JUN", "01/Jan", "15/Jan", "01/Mai", "Proposta Inicial", None]
RULES = ["100% CSN", "100% CSN", "CI Único", "CI Único", "100% CSN Total", "CCTF", "100% csn", None]


def _maybe(r, value, p=0.15):
    return None if r.random() < p else value


def _money(r):
    return Decimal(r.choice([-50, 0, 10, 25, 100, 333, 500, 1200])) + Decimal(r.choice(["0.00", "0.01", "0.99"]))


def random_tables(seed: int) -> dict[str, list[tuple]]:
    r = random.Random(seed)
    facts = []
    for fid in range(1, 700):
        nature, code = r.choice(NATURES)
        revenue_line = r.random() < 0.5
        facts.append((
            fid, r.choice([26, 26, 26, 3]), r.choice([202501, 202506, 202512, 202601]),
            r.choice(SNAPSHOTS), _maybe(r, r.choice(PROJECTS), 0.05),
            None if revenue_line and r.random() < 0.7 else _maybe(r, r.choice(ACTIONS), 0.05),
            code if revenue_line else "3.1.1.01", nature if revenue_line else "Pessoal",
            _maybe(r, _money(r)) if revenue_line else None, _maybe(r, _money(r)) if revenue_line else None,
            None if revenue_line else _maybe(r, _money(r)), _maybe(r, _money(r)), _maybe(r, _money(r)),
        ))
    centres = set()
    for p in range(1, 5):
        for a in range(1, 4):
            for u in range(1, 4):
                company = r.choice([1, 1, 2])
                centres.add((company, f"{p:05d}", f"P{p}", r.choice(["T", "t", "T ", None])))
                if r.random() < 0.85:
                    centres.add((company, f"{p:05d}.{a:06d}", f"A{a}", r.choice(["T", "F", "f"])))
                centres.add((company, f"{p:05d}.{a:06d}.{u:03d}", UNITS[u - 1], r.choice(["T", "t", "F", None, "T "])))
    by_key = {}
    for c in centres:
        by_key.setdefault((c[0], c[1]), c)
    cost_centers = sorted(by_key.values())
    entries = []
    for eid in range(1, 400):
        p, a, u = r.randint(1, 4), r.randint(1, 3), r.randint(1, 3)
        day = dt.date(2025, r.randint(1, 12), r.randint(1, 28))
        text = r.choice([day.isoformat(), f" {day.isoformat()}", f"{day.isoformat()} 10:00:00", "2025-02-30", "n/d", None,
                         f"{day.year}-{day.month}-{day.day}", dt.date(2024, 6, 1).isoformat()])
        row = (eid, r.choice([1, 2]), text, dt.datetime(2025, 12, 31, 12), r.choice([20250101, 20250201]),
               _maybe(r, f"9.{p:05d}.{a:06d}.{u:03d}", 0.05), r.choice(["DESPESA", "despesa ", "RECEITA", None]),
               _maybe(r, _money(r), 0.1), "NF", "made-up memo")
        entries.append(row)
        if r.random() < 0.05:
            entries.append(row)
    rules = [(p, r.choice(RULES)) for p in PROJECTS if r.random() < 0.9]
    rules += rules[:1]
    overrides = [("P2", r.choice(UNITS)), ("P3", "Nenhuma")]
    return {"cube_fact": facts, "cost_centers": cost_centers, "ledger_entries": entries,
            "project_rules": rules, "carrier_overrides": overrides}


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_dir(request, spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp(f"random{request.param}")), random_tables(request.param))


@pytest.mark.parametrize(
    "query,sql",
    [
        (A.apportionment_base, AS.APPORTIONMENT_BASE_SQL),
        (A.apportionment, AS.APPORTIONMENT_SQL),
        (A.monthly_report, AS.MONTHLY_REPORT_SQL),
        (A.carrier_rows, AS.CARRIER_ROWS_SQL),
        (A.budget_execution, AS.BUDGET_EXECUTION_SQL),
        (A.coverage_ratio, AS.COVERAGE_RATIO_SQL),
        (A.unruled_projects, AS.UNRULED_PROJECTS_SQL),
        (A.rules_load, AS.RULES_LOAD_SQL),
        (H.leaf_cost_centers, HS.LEAF_COST_CENTERS_SQL),
        (H.hierarchy_issues, HS.HIERARCHY_ISSUES_SQL),
        (L.ledger_expenses, LS.LEDGER_EXPENSES_SQL),
        (L.late_postings, LS.LATE_POSTINGS_SQL),
        (I.ledger_rejects, IS.LEDGER_REJECTS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_random_tables_match_sql(spark, random_dir, query, sql):
    assert_same_rows(query(spark, random_dir), duck(random_dir), sql)


def test_random_tables_january(spark, random_dir):
    assert_same_rows(A.monthly_report(spark, random_dir, month=1), duck(random_dir), month_ctes(1) + "SELECT * FROM report")

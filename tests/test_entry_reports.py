"""Reviews of ledger entries: against their SQL, and reversals against choosing them one by one."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from apportion.plans import entry_reports as E
from apportion.plans import entry_reports_sql as ES
from apportion.plans.ingest import ledger_ingest, ledger_merge
from apportion.sources.tables import LEDGER_ENTRIES

from .helpers import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["restated_entries", "dated_rule_spend", "spend_at_every_level", "spend_outliers"])
def test_query_matches_sql(spark, folder, name):
    base = data_dir(folder)
    assert assert_same_rows(getattr(E, name)(spark, base), duck(base), getattr(ES, f"{name.upper()}_SQL"))


def chosen_one_by_one(rows):
    """rows: (entry_id, date, key, amount) of the current, valid ledger."""
    free, out = {}, set()
    for number, day, key, amount in rows:
        if amount > 0:
            free.setdefault((key, amount), []).append((day, number))
    for number, day, key, amount in sorted((r for r in rows if r[3] < 0), key=lambda r: (r[1], r[0])):
        fits = [o for o in free.get((key, -amount), []) if 0 <= (day - o[0]).days <= 90]
        if fits:
            free[key, -amount].remove(max(fits))
        out.add((number, *(max(fits)[::-1] if fits else (None, None))))
    return out


def entries(spark, path, rows):
    """rows: (entry_id, company, day, code, kind, amount, batch)"""
    at = dt.datetime(2025, 1, 1)
    full = [(n, company, str(day), at, batch, code, kind, Decimal(amount), "doc", "memo") for n, company, day, code, kind, amount, batch in rows]
    spark.createDataFrame(full, LEDGER_ENTRIES).write.parquet(f"{path}/ledger_entries.parquet")
    return str(path)


@pytest.mark.parametrize("seed", range(3))
def test_reversals_equal_choosing_one_by_one(spark, tmp_path, seed):
    rng = random.Random(seed)
    day = lambda: dt.date(2025, 1, 1) + dt.timedelta(rng.randrange([20, 300, 700][seed]))
    rows = [(n, rng.choice([1, 1, 2]), day(), rng.choice(["9.a", "9.b"]), rng.choice(["DESPESA", "despesa "]), rng.choice([-7, 7, 7, -5, 5, 0]), 1) for n in range(900)]
    rows += [(n, c, d, code, kind, rng.choice([7, -7]), 2) for n, c, d, code, kind, _, _ in rows[:60]] + rows[100:150]
    base = entries(spark, tmp_path, rows)
    latest = {r[0]: r for r in sorted(rows, key=lambda r: r[6])}
    expected = chosen_one_by_one([(n, d, (c, code), a) for n, c, d, code, _, a, _ in latest.values()])
    found = E.reversal_matching(spark, base).collect()
    assert {(r.entry_id, r.original_id, r.original_date) for r in found} == expected and len(found) == len(expected)


def test_reversals_of_the_given_ledger(spark):
    base = data_dir("sf0.01")
    batches = {(r.entry_id, r.batch_id) for r in ledger_merge(spark, base).select("entry_id", "batch_id").collect()}
    valid = {r.entry_id: (r.entry_id, r.entry_date, (r.company_id, r.mgmt_code, r.kind), r.amount) for r in ledger_ingest(spark, base).collect() if (r.entry_id, r.batch_id) in batches}
    found = {(r.entry_id, r.original_id, r.original_date) for r in E.reversal_matching(spark, base).collect()}
    assert found and found == chosen_one_by_one(list(valid.values()))


def test_outliers_by_hand(spark, tmp_path):
    months = [(10, "9.usual", [100, 101, 99, 100, 100, 100, 5000]), (20, "9.even", [10, 10, 10, 10, 11]), (30, "9.short", [1, 900]), (40, "9.limit", [8, 10, 12, 19, 10])]
    rows = [(start + i, 1, dt.date(2025, i + 1, 3), code, "DESPESA", v, 1) for start, code, values in months for i, v in enumerate(values)]
    found = {(r.cc, r.month) for r in E.spend_outliers(spark, entries(spark, tmp_path, rows)).where("outlier").collect()}
    assert found == {("9.usual", 2), ("9.usual", 3), ("9.usual", 7), ("9.even", 5)}

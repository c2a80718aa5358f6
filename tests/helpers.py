"""Shared test helpers: data folders, DuckDB views and multiset comparison of results."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("cube_fact", "ledger_entries", "cost_centers", "project_rules", "carrier_overrides")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """``name`` is one of sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(data_root(), name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    optional = [t for t in ("rule_versions",) if os.path.exists(f"{os.path.join(base_dir, t)}.parquet")]
    for t in (*TABLES, *optional):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(canon(x) for x in r) for r in cur.fetchall()), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same_rows(df, con, sql: str, check_names: bool = True) -> int:
    """Spark result equals the SQL result as a multiset (floats within 1e-7)."""
    names, expected = duck_rows(con, sql)
    if check_names:
        assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n{g}\n{e}"
    return len(got)

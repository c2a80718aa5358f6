"""Small input tables built by the tests, written as Parquet with the declared schemas.

The names, amounts and codes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from apportion.sources.tables import SCHEMAS

LEVY = "Contribuição Nacional de Programas"
AGREEMENTS = "Convênios, Parcerias e Auxílios"


def leaf(project_no: int, action_no: int, unit_no: int) -> str:
    return f"{project_no:05d}.{action_no:06d}.{unit_no:03d}"


# (project no, action no, unit no, unit label) of every leaf cost centre.
LEAVES = {
    "c11": (1, 1, 1, "unit1"), "c12": (1, 1, 2, "unit2"), "c13": (1, 2, 1, "unit1"), "c19": (1, 9, 1, "unit1"),
    "c21": (2, 1, 1, "unit1"), "c31": (3, 1, 1, "unit1"), "c32": (3, 1, 2, "unit2"),
    "c51": (5, 1, 1, "unit1"), "c52": (5, 1, 2, "unit2"), "c61": (6, 1, 1, "unit1"), "c62": (6, 1, 2, "HQ"),
    "c71": (7, 1, 1, "unit1"),
}
CODE = {name: leaf(p, a, u) for name, (p, a, u, _) in LEAVES.items()}


def hand_case_tables() -> dict[str, list[tuple]]:
    """Seven projects for February 2025 (snapshot 01/Fev), one override (prj6 on HQ)."""
    facts = []
    fid = 0

    def fact(snapshot, project, action, nature, revenue=None, expense=None, actual=None):
        nonlocal fid
        fid += 1
        code = "1.1.1.01" if nature == LEVY else ("1.1.1.02" if nature == AGREEMENTS else "3.1.1.01")
        facts.append((fid, 26, 202502, snapshot, project, action, code, nature,
                      None if revenue is None else Decimal(revenue), None if actual is None else Decimal(actual),
                      None if expense is None else Decimal(expense), None, None))

    fact("01/Fev", "prj1", None, LEVY, revenue="600")
    fact("01/Fev", "prj1", None, AGREEMENTS, revenue="200")
    fact("01/Jan", "prj1", None, LEVY, revenue="999")
    fact("01/Fev", "prj2", None, LEVY, revenue="500")
    fact("01/Fev", "prj3", None, AGREEMENTS, revenue="300")
    fact("01/Fev", "prj4", None, LEVY, revenue="100")
    fact("01/Fev", "prj6", None, LEVY, revenue="50")
    fact("01/Fev", "prj7", None, LEVY, revenue="10")
    fact("01/Fev", "prj2", None, LEVY, actual="400")
    for project, action, amount in [
        ("prj1", "act1", "400"), ("prj1", "act2", "600"), ("prj2", "act1", "250"), ("prj3", "act1", "300"),
        ("prj4", "act1", "100"), ("prj5", "act1", "80"), ("prj6", "act1", "200"), ("prj7", "act1", "0"),
    ]:
        fact("01/Fev", project, action, "Pessoal e Encargos", expense=amount)

    centres = set()
    for name, (p, a, u, unit) in LEAVES.items():
        centres.add((1, f"{p:05d}", f"prj{p}", "T"))
        centres.add((1, f"{p:05d}.{a:06d}", f"act{a}", "T"))
        centres.add((1, leaf(p, a, u), unit, "T"))
    centres.add((1, "00004", "prj4", "T"))

    entries = []
    eid = 0
    for day, name, amount in [
        ("2025-01-15", "c11", "100"), ("2025-01-20", "c61", "60"),
        ("2025-02-03", "c11", "50"), ("2025-02-03", "c12", "30"), ("2025-02-04", "c13", "20"),
        ("2025-02-05", "c19", "777"), ("2025-02-06", "c21", "40"), ("2025-02-07", "c31", "70"),
        ("2025-02-08", "c51", "10"), ("2025-02-09", "c62", "40"), ("2025-02-10", "c71", "5"),
        ("2025-03-01", "c11", "999"),
    ]:
        eid += 1
        entries.append((eid, 1, day, dt.datetime.fromisoformat(day + "T12:00:00"), 20250301, "9." + CODE[name],
                        "DESPESA", Decimal(amount), f"NF-{eid}", "made-up memo"))

    rules = [("prj1", "100% CSN"), ("prj2", "100% CSN Total"), ("prj3", "CCTF"), ("prj5", "CI Único"),
             ("prj6", "100% CSN"), ("prj7", "100% CSN")]
    return {
        "cube_fact": facts,
        "cost_centers": sorted(centres),
        "ledger_entries": entries,
        "project_rules": rules,
        "carrier_overrides": [("prj6", "HQ")],
    }


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder

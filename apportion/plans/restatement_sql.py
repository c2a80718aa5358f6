"""DuckDB SQL that states what the restatement report returns: each month computed on three ledgers."""

from apportion.config import JobConfig
from apportion.plans.apportionment_sql import month_ctes

_C = JobConfig()
_PROPORTIONAL = ", ".join(f"'{r}'" for r in _C.proportional_rules)
_LATEST = "SELECT DISTINCT * FROM ledger_entries {0} QUALIFY RANK() OVER (PARTITION BY entry_id ORDER BY batch_id DESC) = 1"


def _amounts(month: int, rows: str) -> str:
    steps = month_ctes(month).replace("FROM ledger_entries", f"FROM ({rows}) delivered")
    return f"""({steps} SELECT project, rule, SUM(apportioned_ytd) AS ytd FROM apportioned
      WHERE rule IN ({_PROPORTIONAL}) GROUP BY project, rule)"""


def _month(month: int) -> str:
    close = f"make_timestamp({_C.year + month // 12}, {month % 12 + 1}, {_C.close_day}, 0, 0, 0)"
    return f"""
SELECT CAST({month} AS INTEGER) AS month, project, rule, c.ytd AS closing_ytd, r.ytd AS reported_ytd, n.ytd AS current_ytd
FROM {_amounts(month, "SELECT * FROM ledger_entries")} r
JOIN {_amounts(month, _LATEST.format(f"WHERE posted_at < {close}"))} c USING (project, rule)
JOIN {_amounts(month, _LATEST.format(""))} n USING (project, rule)"""


REPORT_RESTATEMENT_SQL = "\nUNION ALL\n".join(_month(m) for m in range(1, 13))

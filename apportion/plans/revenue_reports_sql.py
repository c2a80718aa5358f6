"""DuckDB SQL that states what the outlook returns, and the journal's lines but for their odd cents."""

from apportion.config import DEFAULT_MONTH, JobConfig
from apportion.plans.apportionment_sql import MONTH_CTES
from apportion.plans.ledger_reports_sql import DAILY_EXPENSES

_C = JobConfig()
_PROPORTIONAL = ", ".join(f"'{r}'" for r in _C.proportional_rules)

REVENUE_SHARES_SQL = MONTH_CTES + f""",
per_cc AS (SELECT project, rule, cc, CAST(SUM(spent_month) AS DECIMAL(18,2)) AS spent FROM apportioned
  WHERE rule IN ({_PROPORTIONAL}) AND cc IS NOT NULL GROUP BY 1, 2, 3),
project_totals AS (SELECT project, rule, SUM(apportioned_month) AS total FROM apportioned GROUP BY 1, 2),
shared AS (SELECT l.*, total * CAST(spent AS DOUBLE) / NULLIF(CAST(SUM(spent) OVER (PARTITION BY project, rule) AS DOUBLE), 0) AS share
  FROM per_cc l JOIN project_totals USING (project, rule))
SELECT project, rule, cc, spent, share FROM shared WHERE share IS NOT NULL"""

YEAR_END_OUTLOOK_SQL = MONTH_CTES + f""",
sums AS (SELECT project, rule, SUM(apportioned_ytd) AS recognised_ytd FROM apportioned WHERE rule IN ({_PROPORTIONAL}) GROUP BY 1, 2),
before AS ({DAILY_EXPENSES.replace(f"= {_C.year}", f"= {_C.year - 1}")}),
paces AS (SELECT project, rule, SUM(amount) AS whole, SUM(amount) FILTER (month(entry_date) <= {DEFAULT_MONTH}) AS part
  FROM (SELECT DISTINCT project, rule, cc FROM apportioned) p JOIN before USING (cc) GROUP BY 1, 2),
budgets AS (SELECT project, CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS budgeted FROM r GROUP BY 1),
paced AS (SELECT project, rule, recognised_ytd, CASE WHEN part > 0 THEN CAST(whole AS DOUBLE) / CAST(part AS DOUBLE) END AS pace, budgeted
  FROM sums LEFT JOIN paces USING (project, rule) LEFT JOIN budgets USING (project))
SELECT project, rule, recognised_ytd, pace, recognised_ytd * pace AS expected, budgeted,
  CAST(budgeted AS DOUBLE) - recognised_ytd * pace AS gap FROM paced"""

"""DuckDB SQL that states what the checks on the monthly report return."""

from apportion.config import DEFAULT_MONTH, MONTH_ABBREVIATIONS, JobConfig
from apportion.plans.apportionment_sql import MONTH_CTES
from apportion.plans.cube_reports_sql import EXPENSE_BUDGET_SQL, REVENUE_ACTUAL_SQL

_C = JobConfig()
_NEEDLE = "/" + MONTH_ABBREVIATIONS[DEFAULT_MONTH - 1].lower()
_PROPORTIONAL = ", ".join(f"'{r}'" for r in _C.proportional_rules)
_FULL = ", ".join(f"'{r}'" for r in _C.full_rules)

DEFERRED_REVENUE_SQL = MONTH_CTES + f""",
actual AS (
  SELECT project, SUM(revenue_actual) AS executed FROM ({REVENUE_ACTUAL_SQL}) a
  WHERE contains(lower(snapshot), '{_NEEDLE}') GROUP BY project),
recognised AS (SELECT project, SUM(apportioned_ytd) AS recognised_ytd FROM apportioned GROUP BY project),
names AS (SELECT project FROM rev_pivot UNION SELECT project FROM actual UNION SELECT project FROM recognised)
SELECT n.project, CAST(COALESCE(p.project_revenue, 0) AS DECIMAL(18,2)) AS budgeted,
  CAST(COALESCE(a.executed, 0) AS DECIMAL(18,2)) AS executed, g.recognised_ytd,
  CAST(COALESCE(a.executed, 0) AS DOUBLE) - g.recognised_ytd AS open_amount
FROM names n LEFT JOIN rev_pivot p USING (project) LEFT JOIN actual a USING (project) LEFT JOIN recognised g USING (project)
WHERE n.project IS NOT NULL"""

SPEND_TRACE_SQL = MONTH_CTES + f""",
spent AS (
  SELECT cc, COALESCE(SUM(amount) FILTER (month(entry_date) = {DEFAULT_MONTH}), 0) AS spent_month, COALESCE(SUM(amount), 0) AS spent_ytd
  FROM daily WHERE month(entry_date) <= {DEFAULT_MONTH} GROUP BY cc)
SELECT cc, CASE
    WHEN cc IS NULL THEN 'no_code'
    WHEN cc IN (SELECT cc FROM apportioned WHERE cc IS NOT NULL AND rule IN ({_PROPORTIONAL}) AND coverage IS NOT NULL) THEN 'proportional'
    WHEN cc IN (SELECT cc FROM apportioned WHERE cc IS NOT NULL AND rule IN ({_FULL})) THEN 'full'
    WHEN cc IN (SELECT cc FROM apportioned WHERE cc IS NOT NULL AND rule IN ({_PROPORTIONAL})) THEN 'no_coverage'
    WHEN cc IN (SELECT cc FROM apportioned WHERE cc IS NOT NULL AND rule <> '{_C.default_rule}') THEN 'not_computed'
    WHEN cc IN (SELECT cc FROM apportioned WHERE cc IS NOT NULL) THEN 'no_rule'
    WHEN cc IN (SELECT cc FROM leaves WHERE cc IS NOT NULL) THEN 'unbudgeted'
    WHEN cc IN (SELECT code FROM cost_centers WHERE code IS NOT NULL) THEN 'not_active_leaf'
    ELSE 'unknown_code' END AS fate,
  CAST(spent_month AS DECIMAL(18,2)) AS spent_month, CAST(spent_ytd AS DECIMAL(18,2)) AS spent_ytd
FROM spent"""

_CAPTIONS = ", ".join(f"({m}, '/{a.lower()}')" for m, a in enumerate(MONTH_ABBREVIATIONS, 1))

RULE_HISTORY_SQL = f"""
WITH months(month, caption) AS (VALUES {_CAPTIONS}),
budgeted AS (
  SELECT DISTINCT m.month, e.project FROM ({EXPENSE_BUDGET_SQL}) e JOIN months m ON contains(lower(e.snapshot), m.caption)
  WHERE e.project IS NOT NULL AND e.action IS NOT NULL),
dated AS (
  SELECT b.*, (SELECT MAX(valid_from) FROM rule_versions v WHERE v.valid_from <= last_day(make_date({_C.year}, b.month, 1))) AS valid_from
  FROM budgeted b),
ruled AS (
  SELECT DISTINCT d.month, d.project, d.valid_from, COALESCE(v.rule, '{_C.default_rule}') AS rule
  FROM dated d LEFT JOIN rule_versions v ON v.valid_from = d.valid_from AND v.project = d.project),
listed AS (SELECT month, project, list_sort(list(rule)) AS rules FROM ruled GROUP BY month, project),
compared AS (SELECT month, project, rules <> lag(rules) OVER (PARTITION BY project ORDER BY month) AS changed FROM listed)
SELECT r.month, r.project, r.rule, r.valid_from, c.changed FROM ruled r JOIN compared c USING (month, project)"""

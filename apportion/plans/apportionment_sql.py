"""DuckDB SQL that states what the monthly apportionment queries return.

One chain of common table expressions describes the whole month; each query
selects from the step it names. The first row of a project is picked here with
ROW_NUMBER, independently of the windowed MIN the Spark plan uses.
"""

from apportion.config import DEFAULT_MONTH, MONTH_ABBREVIATIONS, JobConfig
from apportion.plans.cube_reports_sql import EXPENSE_BUDGET_SQL, REVENUE_BUDGET_SQL, SLICE
from apportion.plans.hierarchy_reports_sql import LEAF_COST_CENTERS_SQL
from apportion.plans.ledger_reports_sql import DAILY_EXPENSES

_C = JobConfig()
M = DEFAULT_MONTH

_NATURE_SUMS = ",\n  ".join(
    f"CAST(COALESCE(SUM(CASE WHEN nature = '{label}' THEN revenue_budget END), 0) AS DECIMAL(18,2)) AS {name}"
    for label, name in _C.natures
)
_NATURES = ", ".join(_C.nature_columns)
_MASKED_NATURES = ",\n  ".join(
    f"CASE WHEN is_carrier THEN {n} ELSE 0 END AS {n}" if n in _C.masked_natures else n
    for n in _C.nature_columns
)
_PROPORTIONAL = ", ".join(f"'{r}'" for r in _C.proportional_rules)
_FULL = ", ".join(f"'{r}'" for r in _C.full_rules)

def month_ctes(month: int) -> str:
    """The chain of steps for one report month."""
    needle = "/" + MONTH_ABBREVIATIONS[month - 1].lower()
    return f"""
WITH
rev AS ({REVENUE_BUDGET_SQL}),
r AS (SELECT * FROM rev WHERE contains(lower(snapshot), '{needle}') AND project IS NOT NULL),
rev_pivot AS (SELECT project,
  {_NATURE_SUMS},
  CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS project_revenue
  FROM r GROUP BY project),
exp AS ({EXPENSE_BUDGET_SQL}),
classified AS (
  SELECT e.snapshot, e.project, e.action, e.expense_budget, COALESCE(pr.rule, '{_C.default_rule}') AS rule
  FROM exp e LEFT JOIN project_rules pr ON e.project = pr.project),
lines AS (
  SELECT project, action, rule, CAST(COALESCE(SUM(expense_budget), 0) AS DECIMAL(18,2)) AS expense_budget,
         MIN(snapshot) AS snapshot
  FROM classified
  WHERE contains(lower(snapshot), '{needle}') AND project IS NOT NULL AND action IS NOT NULL
  GROUP BY project, action, rule),
budgeted AS (
  SELECT *, CAST(SUM(expense_budget) OVER (PARTITION BY project) AS DECIMAL(18,2)) AS project_budget FROM lines),
leaves AS ({LEAF_COST_CENTERS_SQL}),
attached AS (
  SELECT b.project, b.action, b.rule, b.expense_budget, b.snapshot, b.project_budget, l.cc, l.cc_parent, l.unit
  FROM budgeted b LEFT JOIN leaves l ON l.project = b.project AND l.action = b.action),
with_revenue AS (
  SELECT a.*, {", ".join("p." + n for n in _C.nature_columns)}, p.project_revenue
  FROM attached a LEFT JOIN rev_pivot p ON p.project = a.project),
daily AS ({DAILY_EXPENSES}),
spend AS (
  SELECT cc,
    CAST(COALESCE(SUM(CASE WHEN month(entry_date) = {month} THEN amount END), 0) AS DECIMAL(18,2)) AS spent_month,
    CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS spent_ytd
  FROM daily WHERE cc IS NOT NULL AND month(entry_date) <= {month} GROUP BY cc),
looked AS (
  SELECT w.*, CAST(COALESCE(s.spent_month, 0) AS DECIMAL(18,2)) AS spent_month,
         CAST(COALESCE(s.spent_ytd, 0) AS DECIMAL(18,2)) AS spent_ytd
  FROM with_revenue w LEFT JOIN spend s ON s.cc = w.cc),
totals AS (
  SELECT *,
    CAST(SUM(spent_month) OVER (PARTITION BY project) AS DECIMAL(18,2)) AS project_spent_month,
    CAST(SUM(spent_ytd) OVER (PARTITION BY project) AS DECIMAL(18,2)) AS project_spent_ytd,
    ROW_NUMBER() OVER (PARTITION BY project ORDER BY action ASC NULLS LAST, cc ASC NULLS LAST,
      unit ASC NULLS LAST, cc_parent ASC NULLS LAST, rule ASC NULLS LAST) = 1 AS is_first
  FROM looked),
carriers AS (
  SELECT t.*, CASE WHEN o.project IS NOT NULL THEN COALESCE(t.unit = o.unit, false) ELSE t.is_first END AS is_carrier
  FROM totals t LEFT JOIN carrier_overrides o ON o.project = t.project),
base AS (
  SELECT project, action, rule, expense_budget, snapshot,
    CASE WHEN is_carrier THEN project_budget ELSE 0 END AS project_budget,
    cc, cc_parent, unit,
    {_MASKED_NATURES},
    CASE WHEN is_carrier THEN project_revenue ELSE 0 END AS project_revenue,
    CAST(project_revenue AS DOUBLE) / NULLIF(CAST(project_budget AS DOUBLE), 0) AS coverage,
    spent_month, spent_ytd,
    CASE WHEN is_carrier THEN project_spent_month ELSE 0 END AS project_spent_month,
    CASE WHEN is_carrier THEN project_spent_ytd ELSE 0 END AS project_spent_ytd
  FROM carriers),
apportioned AS (
  SELECT *,
    CASE WHEN rule IN ({_PROPORTIONAL}) THEN CAST(project_spent_month AS DOUBLE) * coverage
         WHEN rule IN ({_FULL}) THEN 0.0 END AS apportioned_month,
    CASE WHEN rule IN ({_PROPORTIONAL}) THEN CAST(project_spent_ytd AS DOUBLE) * coverage
         WHEN rule IN ({_FULL}) THEN CAST(project_revenue AS DOUBLE) END AS apportioned_ytd
  FROM base),
report AS (
  SELECT * FROM apportioned
  WHERE rule <> '{_C.default_rule}' AND (apportioned_ytd IS NULL OR apportioned_ytd <> 0))
"""


MONTH_CTES = month_ctes(M)

_KEY = "project, action, rule, cc, cc_parent, unit"

CLASSIFY_PROJECTS_SQL = MONTH_CTES + "SELECT snapshot, project, action, expense_budget, rule FROM classified"
REVENUE_PIVOT_SQL = MONTH_CTES + f"SELECT project, {_NATURES}, project_revenue FROM rev_pivot"
ROW_TOTAL_SQL = MONTH_CTES + "SELECT project, CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS project_revenue FROM r GROUP BY project"
BUDGET_BY_ACTION_SQL = MONTH_CTES + "SELECT project, action, rule, expense_budget, snapshot FROM lines"
PROJECT_BUDGET_TOTAL_SQL = MONTH_CTES + "SELECT project, action, rule, expense_budget, snapshot, project_budget FROM budgeted"
ATTACH_COST_CENTERS_SQL = MONTH_CTES + "SELECT * FROM attached"
ATTACH_REVENUE_SQL = MONTH_CTES + "SELECT * FROM with_revenue"
LOOKUP_SPEND_SQL = MONTH_CTES + f"SELECT {_KEY}, spent_month, spent_ytd FROM looked"
PROJECT_SPEND_TOTALS_SQL = MONTH_CTES + f"SELECT {_KEY}, spent_month, spent_ytd, project_spent_month, project_spent_ytd FROM totals"
FIRST_ROW_FLAG_SQL = MONTH_CTES + f"SELECT {_KEY}, is_first FROM totals"
CARRIER_ROWS_SQL = MONTH_CTES + f"SELECT {_KEY}, is_first, is_carrier FROM carriers"
CARRIER_CHECK_SQL = MONTH_CTES + """
SELECT project, COUNT(*) AS rows, COUNT(CASE WHEN is_carrier THEN 1 END) AS carriers,
  CASE COUNT(CASE WHEN is_carrier THEN 1 END) WHEN 1 THEN 'ok' WHEN 0 THEN 'none' ELSE 'multiple' END AS status
FROM carriers GROUP BY project"""
COVERAGE_RATIO_SQL = MONTH_CTES + """
SELECT b.project, p.project_revenue, b.project_budget,
  CAST(p.project_revenue AS DOUBLE) / NULLIF(CAST(b.project_budget AS DOUBLE), 0) AS coverage
FROM (SELECT DISTINCT project, project_budget FROM budgeted) b LEFT JOIN rev_pivot p ON p.project = b.project"""
APPORTIONMENT_BASE_SQL = MONTH_CTES + "SELECT * FROM base"
MASK_PROJECT_TOTALS_SQL = APPORTIONMENT_BASE_SQL
APPORTIONMENT_SQL = MONTH_CTES + "SELECT * FROM apportioned"
UNION_BY_NAME_SQL = APPORTIONMENT_SQL
APPORTION_PROPORTIONAL_SQL = MONTH_CTES + f"SELECT * FROM apportioned WHERE rule IN ({_PROPORTIONAL})"
APPORTION_FULL_SQL = MONTH_CTES + f"SELECT * FROM apportioned WHERE rule IN ({_FULL})"
APPORTION_PASSTHROUGH_SQL = MONTH_CTES + f"SELECT * FROM apportioned WHERE rule NOT IN ({_PROPORTIONAL}, {_FULL})"
RULE_DISPATCH_SQL = MONTH_CTES + f"""
SELECT {_KEY}, CASE WHEN rule IN ({_PROPORTIONAL}) THEN 'proportional' WHEN rule IN ({_FULL}) THEN 'full'
  ELSE 'passthrough' END AS strategy FROM base"""
REPORT_FILTER_SQL = MONTH_CTES + f"SELECT {_KEY}, apportioned_ytd FROM report"
MONTHLY_REPORT_SQL = MONTH_CTES + "SELECT * FROM report"
AUDIT_EXTRACTS_SQL = MONTH_CTES + f"SELECT * FROM apportioned WHERE rule IN ({_PROPORTIONAL}, {_FULL})"
PROJECT_APPORTIONMENT_SUMMARY_SQL = MONTH_CTES + """
SELECT project, rule, COUNT(*) AS rows, MAX(coverage) AS coverage,
  SUM(apportioned_month) AS apportioned_month, SUM(apportioned_ytd) AS apportioned_ytd
FROM report GROUP BY project, rule"""
CUSTOM_STRATEGY_SQL = MONTH_CTES + """
SELECT * REPLACE (
  CASE WHEN rule = '100% CONV' THEN CAST(project_spent_month AS DOUBLE) * 0.8 ELSE apportioned_month END AS apportioned_month,
  CASE WHEN rule = '100% CONV' THEN CAST(project_spent_ytd AS DOUBLE) * 0.8 ELSE apportioned_ytd END AS apportioned_ytd)
FROM apportioned"""
BUDGET_EXECUTION_SQL = MONTH_CTES + """,
pb AS (SELECT DISTINCT project, project_budget FROM budgeted),
c AS (SELECT DISTINCT pb.project, l.cc FROM pb JOIN leaves l ON l.project = pb.project),
flags AS (
  SELECT c.project, c.cc,
    bool_and(NOT EXISTS (SELECT 1 FROM lines x WHERE x.project = l.project AND x.action = l.action)) AS unbudgeted
  FROM c JOIN leaves l ON l.project = c.project AND l.cc IS NOT DISTINCT FROM c.cc
  GROUP BY c.project, c.cc),
sums AS (
  SELECT f.project, SUM(s.spent_ytd) AS spent, SUM(CASE WHEN f.unbudgeted THEN s.spent_ytd END) AS unbudgeted
  FROM flags f LEFT JOIN spend s ON s.cc = f.cc GROUP BY f.project)
SELECT pb.project, pb.project_budget,
  CAST(COALESCE(sums.spent, 0) AS DECIMAL(18,2)) AS spent_ytd,
  CAST(COALESCE(sums.unbudgeted, 0) AS DECIMAL(18,2)) AS unbudgeted_spent_ytd,
  CAST(COALESCE(sums.spent, 0) AS DOUBLE) / NULLIF(CAST(pb.project_budget AS DOUBLE), 0) AS execution
FROM pb LEFT JOIN sums ON sums.project = pb.project"""


def _shown(column: str, exact_decimal: bool) -> str:
    # Half-away-from-zero rounding of the value's decimal text, then ',' thousands.
    value = column if exact_decimal else f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(38,12))"
    return f"CASE WHEN {column} IS NULL THEN NULL ELSE format('{{:,.2f}}', round({value}, 2)) END AS {column}"


FORMAT_REPORT_SQL = MONTH_CTES + f"SELECT {_KEY}, " + ", ".join(
    [
        _shown("expense_budget", True),
        _shown("project_budget", True),
        _shown("coverage", False),
        _shown("apportioned_month", False),
        _shown("apportioned_ytd", False),
    ]
) + " FROM report"

UNRULED_PROJECTS_SQL = f"""
WITH e AS (SELECT DISTINCT project FROM ({EXPENSE_BUDGET_SQL}) x WHERE project IS NOT NULL),
m AS (SELECT project FROM e WHERE project NOT IN (SELECT project FROM project_rules))
SELECT m.project,
  (SELECT MIN(pr.project) FROM project_rules pr
   WHERE lower(regexp_replace(pr.project, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(m.project, '^\\s+|\\s+$', '', 'g'))) AS near_match
FROM m"""

RULES_LOAD_SQL = f"""
WITH p AS (SELECT project, COALESCE(rule, '{_C.default_rule}') AS rule, COUNT(*) AS n_rows FROM project_rules GROUP BY 1, 2)
SELECT project, rule, n_rows, COUNT(*) OVER (PARTITION BY project) > 1 AS conflicting,
  rule IN ({", ".join(f"'{r}'" for r in _C.known_rules)}) AS known
FROM p"""

LOAD_PROFILE_SQL = f"""
SELECT 'revenue_budget' AS dataset, (SELECT COUNT(*) FROM ({REVENUE_BUDGET_SQL}) x) AS rows, 5 AS columns
UNION ALL SELECT 'revenue_actual', (SELECT COUNT(*) FROM ({REVENUE_BUDGET_SQL.replace('revenue_budget', 'revenue_actual')}) x), 5
UNION ALL SELECT 'expense_budget', (SELECT COUNT(*) FROM ({EXPENSE_BUDGET_SQL}) x), 4
UNION ALL SELECT 'plan_ratio', (SELECT COUNT(*) FROM (
    SELECT 1 FROM ({SLICE}) s GROUP BY snapshot, project, period % 100
    HAVING COUNT(levy_expense_actual) + COUNT(revenue_budget) + COUNT(expense_plan) > 0) x), 7
UNION ALL SELECT 'leaf_cost_centers', (SELECT COUNT(*) FROM ({LEAF_COST_CENTERS_SQL}) x), 5
UNION ALL SELECT 'ledger_expenses', (SELECT COUNT(*) FROM ({DAILY_EXPENSES}) x), 3"""

REQUIRE_INPUTS_SQL = f"""
SELECT 'revenue_budget' AS input, NOT EXISTS (SELECT 1 FROM ({REVENUE_BUDGET_SQL}) x) AS is_empty
UNION ALL SELECT 'expense_budget', NOT EXISTS (SELECT 1 FROM ({EXPENSE_BUDGET_SQL}) x)
UNION ALL SELECT 'leaf_cost_centers', NOT EXISTS (SELECT 1 FROM ({LEAF_COST_CENTERS_SQL}) x)
UNION ALL SELECT 'ledger_expenses', NOT EXISTS (SELECT 1 FROM ({DAILY_EXPENSES}) x)
UNION ALL SELECT 'revenue_actual', NOT EXISTS (SELECT 1 FROM ({REVENUE_BUDGET_SQL.replace('revenue_budget', 'revenue_actual')}) x)"""

YEAR_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({m} AS INTEGER) AS month, * FROM ({month_ctes(m)} SELECT * FROM report) r{m}" for m in range(1, 13)
)

REPORT_MONTH_CHANGE_SQL = f"""
WITH cur AS (SELECT project, rule, SUM(apportioned_ytd) AS v FROM ({month_ctes(M)} SELECT * FROM report) a GROUP BY 1, 2),
prev AS (SELECT project, rule, SUM(apportioned_ytd) AS v FROM ({month_ctes(M - 1)} SELECT * FROM report) b GROUP BY 1, 2),
k AS (SELECT project, rule FROM cur UNION SELECT project, rule FROM prev)
SELECT k.project, k.rule, cur.v AS apportioned_ytd, prev.v AS previous_ytd, cur.v - prev.v AS change
FROM k LEFT JOIN cur ON cur.project = k.project AND cur.rule = k.rule
       LEFT JOIN prev ON prev.project = k.project AND prev.rule = k.rule"""

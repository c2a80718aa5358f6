"""DuckDB SQL that states what the cube queries return, over views named like the tables."""

from apportion.config import DEFAULT_MONTH, MONTH_ABBREVIATIONS, JobConfig

_C = JobConfig()
M = DEFAULT_MONTH
MONTH_NEEDLE = "/" + MONTH_ABBREVIATIONS[M - 1].lower()

SLICE = f"""
SELECT * FROM cube_fact WHERE entity_id = {_C.entity_id} AND period BETWEEN {_C.first_period} AND {_C.last_period}"""

CUBE_SLICER_SQL = f"""
SELECT fact_id, snapshot, project, action, nature_code, nature, revenue_budget, revenue_actual,
       expense_budget, expense_plan, levy_expense_actual FROM ({SLICE}) s"""

REVENUE_BUDGET_SQL = f"""
SELECT snapshot, project, nature_code, nature, CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS revenue_budget
FROM ({SLICE}) s GROUP BY 1, 2, 3, 4 HAVING SUM(revenue_budget) > 0"""

REVENUE_ACTUAL_SQL = f"""
SELECT snapshot, project, nature_code, nature, CAST(SUM(revenue_actual) AS DECIMAL(18,2)) AS revenue_actual
FROM ({SLICE}) s GROUP BY 1, 2, 3, 4 HAVING SUM(revenue_actual) > 0"""

EXPENSE_BUDGET_SQL = f"""
SELECT snapshot, project, action, CAST(SUM(expense_budget) AS DECIMAL(18,2)) AS expense_budget
FROM ({SLICE}) s GROUP BY 1, 2, 3 HAVING COUNT(expense_budget) > 0"""

PLAN_RATIO_SQL = f"""
SELECT snapshot, project, month, levy_expense_actual, revenue_budget, expense_plan,
       CAST(revenue_budget AS DOUBLE) / NULLIF(CAST(expense_plan AS DOUBLE), 0) AS ratio
FROM (
  SELECT snapshot, project, CAST(period % 100 AS INTEGER) AS month,
         CAST(SUM(levy_expense_actual) AS DECIMAL(18,2)) AS levy_expense_actual,
         CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS revenue_budget,
         CAST(SUM(expense_plan) AS DECIMAL(18,2)) AS expense_plan
  FROM ({SLICE}) s GROUP BY 1, 2, 3) g
WHERE levy_expense_actual IS NOT NULL OR revenue_budget IS NOT NULL OR expense_plan IS NOT NULL"""

PROJECT_IN_LIST_SQL = f"""
SELECT * FROM ({PLAN_RATIO_SQL}) r WHERE project IN (SELECT project FROM carrier_overrides)"""

CUBE_QUERY_SQL = f"""
SELECT snapshot, project, nature_code, nature,
  CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS revenue_budget, CAST(SUM(revenue_actual) AS DECIMAL(18,2)) AS revenue_actual,
  CAST(SUM(expense_budget) AS DECIMAL(18,2)) AS expense_budget, CAST(SUM(expense_plan) AS DECIMAL(18,2)) AS expense_plan,
  CAST(SUM(levy_expense_actual) AS DECIMAL(18,2)) AS levy_expense_actual
FROM ({SLICE}) s GROUP BY 1, 2, 3, 4
HAVING COUNT(revenue_budget) + COUNT(revenue_actual) + COUNT(expense_budget) + COUNT(expense_plan) + COUNT(levy_expense_actual) > 0"""

NONEMPTY_CROSSJOIN_SQL = f"""
SELECT DISTINCT snapshot, project, nature_code, nature FROM ({SLICE}) s WHERE revenue_budget IS NOT NULL"""

NONEMPTY_SNAPSHOTS_SQL = f"SELECT DISTINCT snapshot FROM ({SLICE}) s WHERE expense_budget IS NOT NULL"

SAFE_RATIO_SQL = f"""
SELECT project, revenue_budget, expense_plan,
       CAST(revenue_budget AS DOUBLE) / NULLIF(CAST(expense_plan AS DOUBLE), 0) AS ratio
FROM (SELECT project, CAST(SUM(revenue_budget) AS DECIMAL(18,2)) AS revenue_budget,
             CAST(SUM(expense_plan) AS DECIMAL(18,2)) AS expense_plan
      FROM ({SLICE}) s GROUP BY project) g"""

_CAPTIONS = ", ".join(f"'{a}'" for a in MONTH_ABBREVIATIONS)

MONTH_ABBREVIATION_SQL = f"""
SELECT DISTINCT period, CAST(period % 100 AS INTEGER) AS month,
  CASE WHEN period % 100 BETWEEN 1 AND 12 THEN ([{_CAPTIONS}])[CAST(period % 100 AS INTEGER)] END AS abbreviation
FROM cube_fact"""

SNAPSHOT_MONTH_FILTER_SQL = f"""
SELECT fact_id, snapshot FROM cube_fact WHERE contains(lower(snapshot), '{MONTH_NEEDLE}')"""

MONTH_NONZERO_SHARE_SQL = f"""
WITH l AS (SELECT fact_id, project, revenue_budget FROM ({SLICE}) s
           WHERE contains(lower(snapshot), '{MONTH_NEEDLE}') AND revenue_budget IS NOT NULL AND revenue_budget <> 0)
SELECT fact_id, project, revenue_budget,
  CAST(revenue_budget AS DOUBLE) * 100 / NULLIF(CAST(SUM(revenue_budget) OVER (PARTITION BY project) AS DOUBLE), 0) AS pct
FROM l"""

PERCENT_OF_PROJECT_SQL = f"""
SELECT *, CAST(revenue_budget AS DOUBLE) * 100 / NULLIF(CAST(SUM(revenue_budget) OVER (PARTITION BY project) AS DOUBLE), 0) AS pct
FROM ({REVENUE_BUDGET_SQL}) r"""

REVENUE_EXECUTION_SQL = f"""
WITH b AS (SELECT project, nature_code, nature, SUM(revenue_budget) AS v FROM ({REVENUE_BUDGET_SQL}) r
           WHERE contains(lower(snapshot), '{MONTH_NEEDLE}') GROUP BY 1, 2, 3),
a AS (SELECT project, nature_code, nature, SUM(revenue_actual) AS v FROM ({REVENUE_ACTUAL_SQL}) r
      WHERE contains(lower(snapshot), '{MONTH_NEEDLE}') GROUP BY 1, 2, 3),
k AS (SELECT project, nature_code, nature FROM b UNION SELECT project, nature_code, nature FROM a)
SELECT k.project, k.nature_code, k.nature,
  CAST(COALESCE(b.v, 0) AS DECIMAL(18,2)) AS budget, CAST(COALESCE(a.v, 0) AS DECIMAL(18,2)) AS actual,
  CAST(COALESCE(a.v, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(b.v, 0) AS DOUBLE), 0) AS execution
FROM k
LEFT JOIN b ON b.project IS NOT DISTINCT FROM k.project AND b.nature_code IS NOT DISTINCT FROM k.nature_code AND b.nature IS NOT DISTINCT FROM k.nature
LEFT JOIN a ON a.project IS NOT DISTINCT FROM k.project AND a.nature_code IS NOT DISTINCT FROM k.nature_code AND a.nature IS NOT DISTINCT FROM k.nature"""

SNAPSHOT_DRIFT_SQL = f"""
WITH e AS (
  SELECT *, CAST(regexp_extract(snapshot, '^(\\d{{1,2}})/([A-Za-z]{{3}})$', 1) AS INTEGER) AS d,
         list_position([{", ".join(f"'{a.lower()}'" for a in MONTH_ABBREVIATIONS)}],
                       lower(regexp_extract(snapshot, '^(\\d{{1,2}})/([A-Za-z]{{3}})$', 2))) AS mo
  FROM ({EXPENSE_BUDGET_SQL}) x
  WHERE project IS NOT NULL AND action IS NOT NULL AND regexp_matches(snapshot, '^(\\d{{1,2}})/([A-Za-z]{{3}})$'))
SELECT project, action, snapshot, expense_budget AS budget,
  LAG(snapshot) OVER w AS prev_snapshot, LAG(expense_budget) OVER w AS prev_budget,
  CAST(expense_budget - LAG(expense_budget) OVER w AS DECIMAL(18,2)) AS change
FROM e WHERE mo IS NOT NULL AND mo > 0
WINDOW w AS (PARTITION BY project, action ORDER BY mo, d, snapshot)"""

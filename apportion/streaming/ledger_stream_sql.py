"""DuckDB SQL that states what the streaming ledger jobs hold once every row has arrived."""

from apportion.plans.apportionment_sql import MONTH_CTES
from apportion.plans.ingest_sql import LEDGER_INGEST_SQL
from apportion.plans.ledger_reports_sql import EXPENSE_ROWS

LEDGER_SPEND_STREAM_SQL = f"""
SELECT right(mgmt_code, 16) AS cc, CAST(month(entry_day) AS INTEGER) AS month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS spent
FROM ({EXPENSE_ROWS}) e GROUP BY 1, 2"""

LEDGER_STREAM_DEDUP_SQL = """
SELECT DISTINCT entry_id, company_id, entry_date, posted_at, batch_id, mgmt_code, kind, amount, document_no, memo
FROM ledger_entries"""

LEDGER_STREAM_INGEST_SQL = LEDGER_INGEST_SQL

OVERRUN_ALERTS_SQL = MONTH_CTES + f""",
budgets AS (SELECT DISTINCT project, project_budget FROM budgeted),
owners AS (SELECT DISTINCT project, cc FROM leaves),
expense AS (
  SELECT o.project, e.batch_id, SUM(COALESCE(e.amount, 0)) AS added
  FROM ({EXPENSE_ROWS}) e JOIN owners o ON o.cc = right(e.mgmt_code, 16) GROUP BY ALL),
alerts AS (
  SELECT b.project, b.project_budget, x.batch_id AS first_batch,
    (SELECT SUM(y.added) FROM expense y WHERE y.project = x.project AND y.batch_id <= x.batch_id) AS spent
  FROM expense x JOIN budgets b ON b.project = x.project)
SELECT project, project_budget, first_batch, CAST(spent AS DECIMAL(18,2)) AS spent
FROM alerts WHERE spent > project_budget
QUALIFY ROW_NUMBER() OVER (PARTITION BY project ORDER BY first_batch) = 1"""

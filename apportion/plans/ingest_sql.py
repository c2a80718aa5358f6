"""DuckDB SQL that states what the ledger loading queries return."""

from apportion.plans.ledger_reports_sql import ENTRY_DAY

CHECKED = f"""
SELECT *, {ENTRY_DAY} AS entry_day,
  CASE WHEN ({ENTRY_DAY}) IS NULL THEN 'bad_date'
       WHEN mgmt_code IS NULL THEN 'no_code'
       WHEN kind IS NULL OR lower(trim(kind)) NOT IN ('despesa', 'receita') THEN 'bad_kind'
       WHEN amount IS NULL THEN 'no_amount' END AS reason
FROM ledger_entries"""

LEDGER_INGEST_SQL = f"""
SELECT entry_id, company_id, entry_day AS entry_date, posted_at, batch_id, mgmt_code, right(mgmt_code, 16) AS cc,
       upper(trim(kind)) AS kind, amount, document_no, memo
FROM ({CHECKED}) c WHERE reason IS NULL"""

LEDGER_REJECTS_SQL = f"SELECT entry_id, batch_id, reason FROM ({CHECKED}) c WHERE reason IS NOT NULL"

LEDGER_MERGE_SQL = """
SELECT DISTINCT entry_id, company_id, entry_date, posted_at, batch_id, mgmt_code, kind, amount, document_no, memo
FROM ledger_entries l
WHERE batch_id = (SELECT MAX(batch_id) FROM ledger_entries m WHERE m.entry_id = l.entry_id)"""

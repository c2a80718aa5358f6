"""DuckDB SQL that states what the ledger queries return, over views named like the tables.

Used by the tests as an independent statement of each query's result.
"""

from apportion.config import DEFAULT_MONTH, JobConfig

_C = JobConfig()
M = DEFAULT_MONTH
YEAR = _C.year

# Lenient date parse: shape by regular expression, calendar by TRY_CAST.
ENTRY_DAY = r"""
CASE WHEN regexp_extract(entry_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})( \d{2}:\d{2}:\d{2})?\s*$', 1) NOT IN ('', '0000')
THEN TRY_CAST(
  regexp_extract(entry_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})( \d{2}:\d{2}:\d{2})?\s*$', 1) || '-' ||
  lpad(regexp_extract(entry_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})( \d{2}:\d{2}:\d{2})?\s*$', 2), 2, '0') || '-' ||
  lpad(regexp_extract(entry_date, '^\s*(\d{4})-(\d{1,2})-(\d{1,2})( \d{2}:\d{2}:\d{2})?\s*$', 3), 2, '0') AS DATE)
END"""

PARSED_LEDGER = f"SELECT *, {ENTRY_DAY} AS entry_day FROM ledger_entries"

EXPENSE_ROWS = f"""
SELECT * FROM ({PARSED_LEDGER}) p
WHERE lower(rtrim(kind)) = 'despesa' AND year(entry_day) = {YEAR}"""

DAILY_EXPENSES = f"""
SELECT entry_day AS entry_date, right(mgmt_code, 16) AS cc, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM ({EXPENSE_ROWS}) e GROUP BY 1, 2"""

LEDGER_EXPENSES_SQL = DAILY_EXPENSES

LEDGER_FILTER_SQL = f"SELECT entry_id, batch_id, entry_day AS entry_date, mgmt_code, amount FROM ({EXPENSE_ROWS}) e"

LEDGER_DAILY_SUM_SQL = f"""
SELECT entry_day AS entry_date, right(mgmt_code, 16) AS cc, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM ({PARSED_LEDGER}) p WHERE entry_day IS NOT NULL GROUP BY 1, 2"""

LEDGER_SORT_SQL = f"""
SELECT *, ROW_NUMBER() OVER (ORDER BY entry_date ASC, cc DESC NULLS LAST) AS position
FROM ({DAILY_EXPENSES}) d"""

PREVIEW_SQL = f"SELECT * FROM ({LEDGER_SORT_SQL}) s WHERE position <= 5"

YEAR_TO_DATE_FILTER_SQL = f"SELECT * FROM ({DAILY_EXPENSES}) d WHERE month(entry_date) <= {M}"

DATE_MONTH_FILTER_SQL = f"""
SELECT entry_id, batch_id, entry_day AS entry_date FROM ({PARSED_LEDGER}) p WHERE month(entry_day) = {M}"""

PARSE_ENTRY_DATES_SQL = f"SELECT DISTINCT entry_date, {ENTRY_DAY} AS entry_day FROM ledger_entries"

DATE_PARTS_SQL = f"""
SELECT DISTINCT entry_day, CAST(year(entry_day) AS INTEGER) AS year, CAST(month(entry_day) AS INTEGER) AS month
FROM ({PARSED_LEDGER}) p WHERE entry_day IS NOT NULL"""

CODE_SUFFIX_SQL = """
SELECT DISTINCT mgmt_code, right(mgmt_code, 16) AS cc, CAST(length(rtrim(mgmt_code)) AS INTEGER) AS code_length
FROM ledger_entries"""

MONTHLY_SPEND = f"""
SELECT cc, CAST(month(entry_date) AS INTEGER) AS month, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS spent
FROM ({DAILY_EXPENSES}) d WHERE cc IS NOT NULL GROUP BY 1, 2"""

SPEND_BY_COST_CENTER_SQL = f"""
SELECT cc,
  CAST(COALESCE(SUM(CASE WHEN month(entry_date) = {M} THEN amount END), 0) AS DECIMAL(18,2)) AS spent_month,
  CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS spent_ytd
FROM ({DAILY_EXPENSES}) d WHERE cc IS NOT NULL AND month(entry_date) <= {M} GROUP BY cc"""

MONTHLY_SPEND_SERIES_SQL = f"""
SELECT cc, month, spent,
  CAST(SUM(spent) OVER (PARTITION BY cc ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd
FROM ({MONTHLY_SPEND}) m"""

LATE_POSTINGS_SQL = f"""
WITH r AS (
  SELECT right(mgmt_code, 16) AS cc, CAST(month(entry_day) AS INTEGER) AS month, amount,
         posted_at >= make_timestamp(year(entry_day + INTERVAL 1 MONTH), month(entry_day + INTERVAL 1 MONTH), {_C.close_day}, 0, 0, 0) AS late
  FROM ({EXPENSE_ROWS}) e)
SELECT cc, month,
  CAST(COALESCE(SUM(CASE WHEN NOT late THEN amount END), 0) AS DECIMAL(18,2)) AS on_time,
  CAST(COALESCE(SUM(CASE WHEN late THEN amount END), 0) AS DECIMAL(18,2)) AS late,
  COUNT(CASE WHEN late THEN 1 END) AS late_rows
FROM r GROUP BY cc, month"""

LEDGER_DUPLICATES_SQL = """
SELECT entry_id, batch_id, COUNT(*) AS copies FROM ledger_entries GROUP BY 1, 2 HAVING COUNT(*) > 1"""

LEDGER_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT entry_id, batch_id, amount FROM ledger_entries),
e AS (SELECT entry_id, COUNT(DISTINCT batch_id) AS versions, MIN(batch_id) AS first_batch, MAX(batch_id) AS last_batch
      FROM v GROUP BY entry_id HAVING COUNT(DISTINCT batch_id) > 1)
SELECT e.entry_id, e.versions, e.first_batch, e.last_batch, f.amount AS first_amount, l.amount AS last_amount,
       CAST(l.amount - f.amount AS DECIMAL(18,2)) AS change
FROM e JOIN v f ON f.entry_id = e.entry_id AND f.batch_id = e.first_batch
       JOIN v l ON l.entry_id = e.entry_id AND l.batch_id = e.last_batch"""

ORPHAN_SPEND_SQL = f"""
SELECT right(mgmt_code, 16) AS cc, COUNT(*) AS rows, COUNT(DISTINCT entry_day) AS days,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount
FROM ({EXPENSE_ROWS}) e
WHERE right(mgmt_code, 16) IS NULL OR right(mgmt_code, 16) NOT IN (
    SELECT code FROM cost_centers WHERE length(rtrim(code, ' ')) = 16 AND lower(rtrim(active, ' ')) = 't')
GROUP BY 1"""

"""DuckDB SQL that states what the reviews of ledger entries return."""

from apportion.config import JobConfig
from apportion.plans.hierarchy_reports_sql import LEAF_COST_CENTERS_SQL
from apportion.plans.ledger_reports_sql import DAILY_EXPENSES, ENTRY_DAY, MONTHLY_SPEND_SERIES_SQL, SPEND_BY_COST_CENTER_SQL

_C = JobConfig()


def _restated(month: int) -> str:
    close = f"make_timestamp({_C.year + month // 12}, {month % 12 + 1}, {_C.close_day}, 0, 0, 0)"
    ledger = f"""(SELECT entry_id, right(mgmt_code, {_C.cc_key_length}) AS cc, amount FROM (
    SELECT DISTINCT entry_id, batch_id, mgmt_code, kind, amount, entry_date FROM ledger_entries {{0}}
    QUALIFY RANK() OVER (PARTITION BY entry_id ORDER BY batch_id DESC) = 1) v
  WHERE lower(rtrim(kind)) = '{_C.expense_kind}' AND year({ENTRY_DAY}) = {_C.year} AND month({ENTRY_DAY}) = {month})"""
    return f"""
SELECT {month} AS month, entry_id, c.cc AS closing_cc, c.amount AS closing_amount, n.cc AS current_cc, n.amount AS current_amount,
  CAST(COALESCE(n.amount, 0) - COALESCE(c.amount, 0) AS DECIMAL(18,2)) AS change
FROM (SELECT *, true AS there FROM {ledger.replace("{0}", f"WHERE posted_at < {close}")}) c
FULL JOIN (SELECT *, true AS there FROM {ledger.replace("{0}", "")}) n USING (entry_id)
WHERE c.there IS NULL OR n.there IS NULL OR c.cc IS DISTINCT FROM n.cc OR c.amount IS DISTINCT FROM n.amount"""


RESTATED_ENTRIES_SQL = "\nUNION ALL\n".join(_restated(m) for m in range(1, 13))

DATED_RULE_SPEND_SQL = f"""
WITH spent AS (
  SELECT DISTINCT project, entry_date, cc, amount FROM ({DAILY_EXPENSES}) d JOIN ({LEAF_COST_CENTERS_SQL}) l USING (cc) WHERE project IS NOT NULL),
dated AS (SELECT *, (SELECT MAX(valid_from) FROM rule_versions WHERE valid_from <= entry_date) AS valid_from FROM spent),
rules AS (SELECT DISTINCT valid_from, project, COALESCE(rule, '{_C.default_rule}') AS rule FROM rule_versions)
SELECT project, COALESCE(rule, '{_C.default_rule}') AS rule, CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(18,2)) AS amount,
  MIN(entry_date) AS first_day, MAX(entry_date) AS last_day
FROM dated LEFT JOIN rules USING (valid_from, project) GROUP BY 1, 2"""

# A node's members are the codes that are the node itself or go on with a dot.
SPEND_AT_EVERY_LEVEL_SQL = f"""
WITH spent AS ({SPEND_BY_COST_CENTER_SQL}),
nodes AS (SELECT DISTINCT array_to_string(string_split(cc, '.')[1:n], '.') AS node, CAST(n AS INTEGER) AS level
  FROM spent, range(1, 30) r(n) WHERE n <= len(string_split(cc, '.')))
SELECT node, level, (SELECT MIN(label) FROM cost_centers WHERE code = node) AS label,
  CAST(SUM(spent_month) AS DECIMAL(18,2)) AS spent_month, CAST(SUM(spent_ytd) AS DECIMAL(18,2)) AS spent_ytd
FROM nodes JOIN spent ON cc = node OR starts_with(cc, node || '.') GROUP BY node, level"""

SPEND_OUTLIERS_SQL = f"""
WITH series AS ({MONTHLY_SPEND_SERIES_SQL}),
middles AS (SELECT cc, median(CAST(spent AS DOUBLE)) AS middle FROM series GROUP BY cc),
spreads AS (SELECT cc, middle, 4.5 * median(abs(spent - middle)) AS width FROM series JOIN middles USING (cc) GROUP BY cc, middle)
SELECT cc, month, spent, middle - width AS low, middle + width AS high, abs(spent - middle) > width + 1e-6 AS outlier
FROM series JOIN spreads USING (cc)"""

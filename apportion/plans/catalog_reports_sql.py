"""DuckDB SQL that states what the source-level queries return."""

from apportion.plans.cube_reports_sql import REVENUE_BUDGET_SQL
from apportion.plans.hierarchy_reports_sql import LEAF_COST_CENTERS_SQL
from apportion.plans.ledger_reports_sql import DAILY_EXPENSES

# The default request "revenue_budget, Leaf_Cost_Centers ,LEDGER_EXPENSES", described.
NAMED_DATASETS_SQL = f"""
SELECT 'revenue_budget' AS dataset, (SELECT COUNT(*) FROM ({REVENUE_BUDGET_SQL}) x) AS rows, 5 AS columns
UNION ALL SELECT 'Leaf_Cost_Centers', (SELECT COUNT(*) FROM ({LEAF_COST_CENTERS_SQL}) x), 5
UNION ALL SELECT 'LEDGER_EXPENSES', (SELECT COUNT(*) FROM ({DAILY_EXPENSES}) x), 3"""

SQL_SOURCE_SQL = LEAF_COST_CENTERS_SQL

"""DuckDB SQL that states what the hierarchy queries return, over views named like the tables."""

P1 = "CASE WHEN strpos(code, '.') = 0 THEN code ELSE left(code, strpos(code, '.') - 1) END"
P2 = r"CASE WHEN regexp_matches(code, '^[^.]*\.[^.]*\.') THEN regexp_extract(code, '^([^.]*\.[^.]*)\.', 1) ELSE code END"

PATH_PREFIX_SQL = f"SELECT company_id, code, {P1} AS p1, {P2} AS p2 FROM cost_centers"

ACTIVE = "COALESCE(lower(trim(active)) = 't', false)"

ACTIVE_LEAF_FILTER_SQL = f"""
SELECT company_id, code, label FROM cost_centers WHERE length(rtrim(code)) = 16 AND {ACTIVE}"""

HIERARCHY_FLATTEN_SQL = f"""
SELECT c.company_id, c.code, p.label AS project, a.code AS cc_parent, a.label AS action
FROM cost_centers c
LEFT JOIN cost_centers p ON p.company_id = c.company_id AND p.code = {P1.replace('code', 'c.code')}
LEFT JOIN cost_centers a ON a.company_id = c.company_id AND a.code = {P2.replace('code', 'c.code')}"""

LEAF_COST_CENTERS_SQL = f"""
SELECT DISTINCT c.code AS cc, a.code AS cc_parent, a.label AS action, p.label AS project, c.label AS unit
FROM cost_centers c
LEFT JOIN cost_centers p ON p.company_id = c.company_id AND p.code = {P1.replace('code', 'c.code')}
LEFT JOIN cost_centers a ON a.company_id = c.company_id AND a.code = {P2.replace('code', 'c.code')}
WHERE length(rtrim(c.code)) = 16 AND COALESCE(lower(trim(c.active)) = 't', false)"""

DISTINCT_COST_CENTERS_SQL = "SELECT DISTINCT code, label, active FROM cost_centers"

HIERARCHY_ISSUES_SQL = r"""
WITH n AS (
  SELECT c.*, CASE WHEN strpos(c.code, '.') > 0 THEN regexp_extract(c.code, '^(.*)\.[^.]*$', 1) END AS parent
  FROM cost_centers c),
j AS (
  SELECT n.company_id, n.code, n.active, n.parent, p.code AS pcode, p.active AS pactive,
         (SELECT COUNT(DISTINCT m.company_id) FROM cost_centers m WHERE m.code = n.code) AS companies
  FROM n LEFT JOIN cost_centers p ON p.company_id = n.company_id AND p.code = n.parent)
SELECT DISTINCT company_id, code, issue FROM (
  SELECT company_id, code, 'bad_flag' AS issue FROM j
    WHERE active IS NULL OR lower(trim(active)) NOT IN ('t', 'f')
  UNION ALL SELECT company_id, code, 'bad_length' FROM j
    WHERE length(code) - length(replace(code, '.', '')) = 2 AND length(rtrim(code)) <> 16
  UNION ALL SELECT company_id, code, 'orphan' FROM j WHERE strpos(code, '.') > 0 AND pcode IS NULL
  UNION ALL SELECT company_id, code, 'inactive_parent' FROM j
    WHERE length(rtrim(code)) = 16 AND COALESCE(lower(trim(active)) = 't', false)
      AND pcode IS NOT NULL AND NOT COALESCE(lower(trim(pactive)) = 't', false)
  UNION ALL SELECT company_id, code, 'multi_company' FROM j WHERE companies > 1
) x"""

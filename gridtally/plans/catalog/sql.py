"""DuckDB SQL equivalents of the catalog reports, over views named after the input tables."""

from gridtally.plans.catalog.columns import HISTORY_COLUMNS

_STATE_COLUMNS = """
SELECT * FROM catalog_columns
WHERE table_schema = 'roh' AND contains(lower(table_name), 'coverage_')
  AND NOT contains(lower(table_name), 'bridge')
"""

DISCOVER_STATE_TABLES = f"""
SELECT table_name, len(own) AS column_count,
       coalesce(array_to_string([c FOR c IN expected IF NOT list_contains(own, c)], '|'), '')
           AS missing_columns,
       coalesce(array_to_string([c FOR c IN own IF NOT list_contains(expected, c)], '|'), '')
           AS extra_columns,
       list_has_all(own, expected) AS ready
FROM (SELECT table_name, list(column_name ORDER BY column_name) AS own,
             {sorted(HISTORY_COLUMNS)} AS expected
      FROM ({_STATE_COLUMNS}) GROUP BY table_name)
"""

RETYPED_STATE_COLUMNS = f"""
SELECT table_name, column_name, data_type, usual_type, usual_tables
FROM ({_STATE_COLUMNS})
JOIN (SELECT column_name, data_type AS usual_type, count(*) AS usual_tables
      FROM ({_STATE_COLUMNS}) GROUP BY column_name, data_type
      QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, data_type) = 1)
USING (column_name)
WHERE data_type <> usual_type
"""

TABLE_COLUMN_LISTS = """
SELECT table_schema, table_name,
       string_agg('"' || column_name || '"', ',' ORDER BY ordinal_position, column_name) AS cols,
       count(*) AS column_count
FROM catalog_columns WHERE column_name NOT IN ('geom', 'nr_gesamt', 'nr_alle') GROUP BY ALL
"""

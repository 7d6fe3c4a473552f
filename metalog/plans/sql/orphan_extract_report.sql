-- Per source: column rows without a relation row, and rows from unregistered sources.
WITH orphan AS (
  SELECT DISTINCT c.source_id, c.table_schema, c.table_name, c.column_name, c.ordinal_position
  FROM info_columns c
  WHERE NOT EXISTS (SELECT 1 FROM info_tables t WHERE t.source_id = c.source_id
                    AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
), per_source AS (
  SELECT source_id, count(*) AS orphan_columns,
         count(DISTINCT (table_schema, table_name)) AS orphan_relations
  FROM orphan GROUP BY source_id
), all_rows AS (
  SELECT source_id FROM info_schemata UNION ALL SELECT source_id FROM info_tables
  UNION ALL SELECT source_id FROM info_columns
), counted AS (
  SELECT source_id, count(*) AS n FROM all_rows GROUP BY source_id
)
SELECT * FROM (
  SELECT c.source_id,
         c.source_id IN (SELECT source_id FROM db_sources) AS registered,
         coalesce(p.orphan_columns, 0) AS orphan_columns,
         coalesce(p.orphan_relations, 0) AS orphan_relations,
         CASE WHEN c.source_id IN (SELECT source_id FROM db_sources) THEN 0 ELSE c.n END AS unregistered_rows
  FROM counted c LEFT JOIN per_source p ON p.source_id = c.source_id
) WHERE orphan_columns > 0 OR orphan_relations > 0 OR unregistered_rows > 0

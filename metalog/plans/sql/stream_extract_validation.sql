-- The streamed quarantine after all input has landed equals the batch validation.
WITH positions AS (
  SELECT source_id, table_schema, table_name, ordinal_position, count(DISTINCT column_name) AS names
  FROM info_columns GROUP BY source_id, table_schema, table_name, ordinal_position
)
SELECT * FROM (
  SELECT c.source_id, c.table_schema, c.table_name, c.column_name, c.ordinal_position,
         CASE WHEN c.source_id NOT IN (SELECT source_id FROM db_sources) THEN 'unknown_source'
              WHEN NOT EXISTS (SELECT 1 FROM info_tables t WHERE t.source_id = c.source_id
                               AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
                THEN 'no_relation'
              WHEN c.data_type IS NULL THEN 'null_type'
              WHEN c.is_nullable IS NULL OR c.is_nullable NOT IN ('YES', 'NO') THEN 'bad_nullable'
              WHEN p.names > 1 THEN 'repeated_position'
         END AS reason
  FROM info_columns c
  JOIN positions p ON p.source_id = c.source_id AND p.table_schema = c.table_schema
                  AND p.table_name = c.table_name AND p.ordinal_position = c.ordinal_position
) WHERE reason IS NOT NULL

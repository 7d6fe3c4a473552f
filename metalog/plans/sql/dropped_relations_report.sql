-- Landed relations that yield no catalog entry, with the first reason that applies.
WITH r AS (SELECT DISTINCT source_id, table_schema, table_name, table_type FROM info_tables)
SELECT * FROM (
  SELECT r.*,
         CASE WHEN r.source_id NOT IN (SELECT source_id FROM db_sources) THEN 'unknown_source'
              WHEN r.table_type NOT IN ('BASE TABLE', 'VIEW') THEN 'other_type'
              WHEN NOT EXISTS (SELECT 1 FROM info_schemata s
                               WHERE s.source_id = r.source_id AND s.schema_name = r.table_schema
                                 AND s.schema_name NOT LIKE 'pg_%' AND s.schema_name <> 'information_schema')
                THEN 'schema_filtered'
              WHEN NOT EXISTS (SELECT 1 FROM info_columns c
                               WHERE c.source_id = r.source_id AND c.table_schema = r.table_schema
                                 AND c.table_name = r.table_name) THEN 'no_columns'
         END AS reason
  FROM r
) WHERE reason IS NOT NULL

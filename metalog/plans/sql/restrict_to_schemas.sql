-- Exported-kind relations whose schema is a user schema of the same source.
SELECT DISTINCT t.source_id, t.table_schema, t.table_name,
       CASE t.table_type WHEN 'BASE TABLE' THEN 'table' ELSE 'view' END AS kind
FROM info_tables t
WHERE t.table_type IN ('BASE TABLE', 'VIEW')
  AND EXISTS (SELECT 1 FROM info_schemata s
              WHERE s.source_id = t.source_id AND s.schema_name = t.table_schema
                AND s.schema_name NOT LIKE 'pg_%' AND s.schema_name <> 'information_schema')

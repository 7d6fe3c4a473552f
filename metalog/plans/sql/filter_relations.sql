-- Distinct relations of the exported kinds.
SELECT DISTINCT source_id, table_schema, table_name,
       CASE table_type WHEN 'BASE TABLE' THEN 'table' ELSE 'view' END AS kind
FROM info_tables
WHERE table_type IN ('BASE TABLE', 'VIEW')

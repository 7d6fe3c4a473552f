-- User schemas per source: system names (LIKE 'pg_%', information_schema) dropped, repeats removed.
SELECT DISTINCT source_id, schema_name
FROM info_schemata
WHERE schema_name NOT LIKE 'pg_%' AND schema_name <> 'information_schema'

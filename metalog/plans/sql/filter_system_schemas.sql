-- Every schema name seen, kept or not under both filters, and in how many sources.
SELECT schema_name,
       (schema_name NOT LIKE 'pg_%' AND schema_name <> 'information_schema') AS kept,
       NOT (starts_with(schema_name, 'pg_') OR schema_name = 'information_schema') AS kept_corrected,
       count(DISTINCT source_id) AS sources
FROM info_schemata
GROUP BY schema_name

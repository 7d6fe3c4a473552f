-- One row per (source_id, schema_name) with the number of landed copies.
SELECT source_id, schema_name, count(*) AS copies
FROM info_schemata
GROUP BY source_id, schema_name

-- Curated columns: one row per distinct landed column row (NULLs equal), first landing and copies.
SELECT source_id, table_schema, table_name, column_name, ordinal_position, data_type, is_nullable,
       column_default, character_maximum_length, udt_name, captured_at,
       min(landed_at) AS first_landed_at, count(*) AS copies
FROM info_columns
GROUP BY source_id, table_schema, table_name, column_name, ordinal_position, data_type, is_nullable,
         column_default, character_maximum_length, udt_name, captured_at

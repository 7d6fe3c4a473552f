-- Distinct column rows of relations that have an info_tables row of type 'BASE TABLE'.
SELECT DISTINCT c.source_id, c.table_schema, c.table_name, c.column_name, c.ordinal_position,
       c.data_type, c.is_nullable
FROM info_columns c
WHERE EXISTS (SELECT 1 FROM info_tables t
              WHERE t.source_id = c.source_id AND t.table_schema = c.table_schema
                AND t.table_name = c.table_name AND t.table_type = 'BASE TABLE')

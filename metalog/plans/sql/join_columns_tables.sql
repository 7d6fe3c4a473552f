-- Distinct column rows joined to every table_type their relation is listed under.
SELECT DISTINCT t.source_id, t.table_schema, t.table_name, t.table_type, c.column_name,
       c.ordinal_position, c.data_type, c.is_nullable
FROM info_columns c
JOIN info_tables t
  ON t.source_id = c.source_id AND t.table_schema = c.table_schema AND t.table_name = c.table_name

-- The schema aspect of every table and view in a user schema (any source), as JSON text.
WITH us AS (
  SELECT DISTINCT source_id, schema_name FROM info_schemata
  WHERE schema_name NOT LIKE 'pg_%' AND schema_name <> 'information_schema'
), rel AS (
  SELECT DISTINCT t.source_id, t.table_schema, t.table_name,
         CASE t.table_type WHEN 'BASE TABLE' THEN 'table' ELSE 'view' END AS kind
  FROM info_tables t JOIN us ON t.source_id = us.source_id AND t.table_schema = us.schema_name
  WHERE t.table_type IN ('BASE TABLE', 'VIEW')
)
, fields AS (
  SELECT DISTINCT r.kind, r.source_id, r.table_schema, r.table_name, c.column_name, c.ordinal_position,
         c.data_type, c.is_nullable
  FROM rel r JOIN info_columns c
    ON c.source_id = r.source_id AND c.table_schema = r.table_schema AND c.table_name = r.table_name
), classified AS (
  SELECT *,
         CASE WHEN is_nullable = 'YES' THEN 'NULLABLE' ELSE 'REQUIRED' END AS mode,
         CASE WHEN upper(data_type) IN ('INTEGER', 'BIGINT', 'SMALLINT', 'NUMERIC', 'DECIMAL', 'REAL', 'DOUBLE PRECISION') THEN 'NUMBER'
              WHEN upper(data_type) IN ('TEXT', 'VARCHAR', 'CHAR', 'BPCHAR') THEN 'STRING'
              WHEN upper(data_type) IN ('TIMESTAMP', 'TIMESTAMPTZ', 'DATE', 'TIME', 'TIMETZ') THEN 'DATETIME'
              WHEN upper(data_type) = 'BOOLEAN' THEN 'BOOLEAN'
              ELSE 'OTHER' END AS metadata_type
  FROM fields
)
, field_lists AS (
  SELECT kind, source_id, table_schema, table_name,
         to_json(list(CASE WHEN data_type IS NULL
                           THEN json_object('name', column_name, 'mode', mode, 'metadataType', metadata_type)
                           ELSE json_object('name', column_name, 'mode', mode, 'dataType', data_type,
                                            'metadataType', metadata_type) END
                      ORDER BY ordinal_position, column_name, mode, data_type NULLS FIRST, metadata_type)) AS fields
  FROM classified
  GROUP BY kind, source_id, table_schema, table_name
)
SELECT source_id, table_schema, table_name, kind,
       CAST(json_object('catalog-types.global.schema',
                        json_object('aspect_type', 'catalog-types.global.schema',
                                    'data', json_object('fields', json(fields)))) AS VARCHAR) AS aspect
FROM field_lists

-- Each exported item's ancestors, nearest first, found by following parent links to the root.
WITH RECURSIVE export_items AS (
WITH us AS (
  SELECT DISTINCT source_id, schema_name FROM info_schemata
  WHERE schema_name NOT LIKE 'pg_%' AND schema_name <> 'information_schema'
    AND source_id IN (SELECT source_id FROM db_sources)
), rel AS (
  SELECT DISTINCT t.source_id, t.table_schema, t.table_name,
         CASE t.table_type WHEN 'BASE TABLE' THEN 'table' ELSE 'view' END AS kind
  FROM info_tables t JOIN us ON t.source_id = us.source_id AND t.table_schema = us.schema_name
  WHERE t.table_type IN ('BASE TABLE', 'VIEW')
    AND EXISTS (SELECT 1 FROM info_columns c WHERE c.source_id = t.source_id
                AND c.table_schema = t.table_schema AND c.table_name = t.table_name)
), objects AS (
  SELECT DISTINCT 'instance' AS kind, target_project, target_location, entry_group, host,
         CAST(NULL AS BIGINT) AS source_id, CAST(NULL AS VARCHAR) AS database,
         CAST(NULL AS VARCHAR) AS schema_name, CAST(NULL AS VARCHAR) AS table_name
  FROM db_sources
  UNION ALL
  SELECT 'database', target_project, target_location, entry_group, host, source_id, database, NULL, NULL
  FROM db_sources
  UNION ALL
  SELECT 'schema', d.target_project, d.target_location, d.entry_group, d.host, d.source_id, d.database,
         us.schema_name, NULL
  FROM us JOIN db_sources d ON d.source_id = us.source_id
  UNION ALL
  SELECT r.kind, d.target_project, d.target_location, d.entry_group, d.host, d.source_id, d.database,
         r.table_schema, r.table_name
  FROM rel r JOIN db_sources d ON d.source_id = r.source_id
), paths AS (
  SELECT *,
         'projects/' || target_project || '/locations/' || target_location || '/entryGroups/' || entry_group
           || '/entries/' || replace(host, ':', '@') AS i_name,
         'postgresql:`' || host || '`' AS i_fqn
  FROM objects
), named AS (
  SELECT *,
         i_name || '/databases/' || database AS d_name,
         i_name || '/databases/' || database || '/database_schemas/' || replace(schema_name, '#', '!') AS s_name,
         i_fqn || '.' || database AS d_fqn,
         i_fqn || '.' || database || '.'
           || CASE WHEN contains(schema_name, '#') THEN '`' || schema_name || '`' ELSE schema_name END AS s_fqn
  FROM paths
), ids AS (
  SELECT *,
         CASE kind WHEN 'instance' THEN i_name WHEN 'database' THEN d_name WHEN 'schema' THEN s_name
                   WHEN 'table' THEN s_name || '/tables/' || table_name
                   ELSE s_name || '/views/' || table_name END AS name
  FROM named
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
), items AS (
  SELECT i.*, f.fields,
         i.target_project || '.' || i.target_location || '.postgresql-' || i.kind AS marker_key,
         CASE i.kind WHEN 'instance' THEN '' WHEN 'database' THEN i.i_name WHEN 'schema' THEN i.i_name
                     WHEN 'table' THEN i.s_name ELSE '' END AS parent_entry
  FROM ids i
  LEFT JOIN field_lists f ON f.kind = i.kind AND f.source_id = i.source_id
                         AND f.table_schema = i.schema_name AND f.table_name = i.table_name
)
SELECT name, kind, parent_entry,
       CAST(CASE WHEN kind IN ('instance', 'database') THEN json_object(
         'entry', json_object(
           'name', name,
           'fully_qualified_name', CASE kind WHEN 'instance' THEN i_fqn ELSE d_fqn END,
           'parent_entry', parent_entry,
           'aspects', json_object(marker_key, json_object('aspect_type', marker_key, 'data', json_object())),
           'entry_type', 'projects/' || target_project || '/locations/' || target_location
                         || '/entryTypes/postgresql-' || kind),
         'aspect_keys', [marker_key],
         'update_mask', ['aspects'])
       ELSE json_object(
         'entry', json_object(
           'name', name,
           'fully_qualified_name', CASE kind WHEN 'schema' THEN s_fqn ELSE s_fqn || '.' || table_name END,
           'parent_entry', parent_entry,
           'entry_source', json_object('display_name', CASE kind WHEN 'schema' THEN schema_name ELSE table_name END,
                                       'system', 'postgresql'),
           'aspects', CASE WHEN kind IN ('table', 'view')
                             THEN json_object('catalog-types.global.schema',
                                              json_object('aspect_type', 'catalog-types.global.schema',
                                                          'data', json_object('fields', json(fields))),
                                              marker_key, json_object('aspect_type', marker_key, 'data', json_object()))
                           ELSE json_object(marker_key, json_object('aspect_type', marker_key, 'data', json_object())) END,
           'entry_type', 'projects/' || target_project || '/locations/' || target_location
                         || '/entryTypes/postgresql-' || kind),
         'aspect_keys', CASE WHEN kind IN ('table', 'view') THEN ['catalog-types.global.schema', marker_key]
                             ELSE [marker_key] END,
         'update_mask', ['aspects']) END AS VARCHAR) AS item
FROM items
), parents AS (
  SELECT name, min(parent_entry) AS up FROM export_items GROUP BY name
), numbered AS (
  SELECT row_number() OVER () AS rid, name, kind, parent_entry FROM export_items
), walk(rid, here, path) AS (
  SELECT rid, parent_entry, CAST([] AS VARCHAR[]) FROM numbered
  UNION ALL
  SELECT w.rid, p.up, list_append(w.path, w.here)
  FROM walk w JOIN parents p ON p.name = w.here
  WHERE w.here <> ''
), ends AS (
  SELECT rid, path, here FROM walk
  QUALIFY row_number() OVER (PARTITION BY rid ORDER BY len(path) DESC) = 1
)
SELECT n.name, n.kind, e.path AS ancestors, CAST(len(e.path) AS INTEGER) AS depth, e.here <> '' AS dangling
FROM numbered n JOIN ends e ON e.rid = n.rid

-- Each object's marker aspect key and its aspect key list.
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
SELECT kind, target_project, target_location, entry_group, host, source_id, schema_name, table_name,
       target_project || '.' || target_location || '.postgresql-' || kind AS marker_key,
       CASE WHEN kind IN ('table', 'view')
            THEN ['catalog-types.global.schema', target_project || '.' || target_location || '.postgresql-' || kind]
            ELSE [target_project || '.' || target_location || '.postgresql-' || kind] END AS aspect_keys
FROM ids

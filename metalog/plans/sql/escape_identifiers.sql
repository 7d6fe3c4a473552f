-- How each host and user-schema identifier is spelled in names and qualified names.
WITH parts AS (
  SELECT DISTINCT 'host' AS part, host AS value, replace(host, ':', '@') AS in_name,
         '`' || host || '`' AS in_fqn
  FROM db_sources
  UNION ALL
  SELECT DISTINCT 'schema', schema_name, replace(schema_name, '#', '!'),
         CASE WHEN contains(schema_name, '#') THEN '`' || schema_name || '`' ELSE schema_name END
  FROM info_schemata
  WHERE schema_name NOT LIKE 'pg_%' AND schema_name <> 'information_schema'
)
SELECT part, value, in_name, in_fqn,
       count(*) OVER (PARTITION BY part, in_name) > 1 AS collides
FROM parts

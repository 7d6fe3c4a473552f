-- Per registered database: which extracts arrived, capture and landing times, worst delay.
WITH all_rows AS (
  SELECT source_id, 's' AS t, captured_at, landed_at FROM info_schemata
  UNION ALL SELECT source_id, 't', captured_at, landed_at FROM info_tables
  UNION ALL SELECT source_id, 'c', captured_at, landed_at FROM info_columns
), per_source AS (
  SELECT source_id,
         bool_or(t = 's') AS has_schemata, bool_or(t = 't') AS has_tables, bool_or(t = 'c') AS has_columns,
         min(captured_at) AS first_captured, max(captured_at) AS last_captured, max(landed_at) AS last_landed,
         max((epoch_us(landed_at) - epoch_us(captured_at)) // 1000000) AS max_delay_seconds
  FROM all_rows GROUP BY source_id
)
SELECT d.source_id,
       coalesce(p.has_schemata, false) AS has_schemata,
       coalesce(p.has_tables, false) AS has_tables,
       coalesce(p.has_columns, false) AS has_columns,
       p.first_captured, p.last_captured, p.last_landed, p.max_delay_seconds
FROM db_sources d LEFT JOIN per_source p ON p.source_id = d.source_id

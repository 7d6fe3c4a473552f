-- Registered databases and how far the most overdue of their three extracts lags the newest capture anywhere (24 h limit).
WITH captured AS (
  SELECT source_id, captured_at, 'schemata' AS extract FROM info_schemata
  UNION ALL SELECT source_id, captured_at, 'tables' FROM info_tables
  UNION ALL SELECT source_id, captured_at, 'columns' FROM info_columns
), per_extract AS (
  SELECT source_id, extract, max(captured_at) AS latest FROM captured GROUP BY source_id, extract
), per_source AS (
  SELECT source_id, CASE WHEN count(latest) = 3 THEN min(latest) END AS last_captured FROM per_extract GROUP BY source_id
), newest AS (
  SELECT max(epoch_us(captured_at)) AS us FROM captured
)
SELECT d.source_id, d.host, d.database, p.last_captured,
       ((SELECT us FROM newest) - epoch_us(p.last_captured)) / 3600000000.0 AS hours_behind,
       coalesce(((SELECT us FROM newest) - epoch_us(p.last_captured)) / 3600000000.0 > 24.0, true) AS stale
FROM db_sources d LEFT JOIN per_source p ON p.source_id = d.source_id

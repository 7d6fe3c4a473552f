-- Stored entries whose parent entry is not a stored entry.
WITH good AS (
  SELECT DISTINCT value FROM catalog_snapshot
  WHERE CASE WHEN json_valid(value)
             THEN json_type(value) = 'OBJECT' AND json_type(value, '$.entry.name') = 'VARCHAR'
                  AND json_extract_string(value, '$.entry.name') <> ''
             ELSE false END
), loaded AS (
  SELECT json_extract_string(value, '$.entry.name') AS name,
         json_extract_string(value, '$.entry.entry_type') AS entry_type,
         json_extract_string(value, '$.entry.parent_entry') AS parent_entry,
         json_extract_string(value, '$.entry.fully_qualified_name') AS fully_qualified_name,
         coalesce(CAST(json_extract(value, '$.aspect_keys') AS VARCHAR[]), []) AS aspect_keys,
         CASE json_type(value, '$.update_mask')
              WHEN 'ARRAY' THEN CAST(json_extract(value, '$.update_mask') AS VARCHAR[])
              WHEN 'VARCHAR' THEN [json_extract_string(value, '$.update_mask')]
              ELSE ['aspects'] END AS update_mask,
         coalesce(list_sort(json_keys(value, '$.entry.aspects')), []) AS aspect_types
  FROM good
)
SELECT DISTINCT name, parent_entry FROM loaded
WHERE parent_entry IS NOT NULL AND parent_entry <> ''
  AND parent_entry NOT IN (SELECT name FROM loaded)

-- Stored entries per entry group and type, plus the number of unreadable lines.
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
SELECT CASE WHEN contains(name, '/entries/') THEN name[1:strpos(name, '/entries/') - 1] ELSE name END AS entry_group,
       entry_type, count(DISTINCT name) AS entries
FROM loaded
GROUP BY ALL
UNION ALL
SELECT NULL, NULL, count(*) FROM catalog_snapshot
WHERE NOT CASE WHEN json_valid(value)
               THEN json_type(value) = 'OBJECT'
                    AND coalesce(json_type(value, '$.entry.name') = 'VARCHAR', false)
                    AND coalesce(json_extract_string(value, '$.entry.name') <> '', false)
               ELSE false END

-- Stored aspects in scope 1's group that the export never produces, and whether scope 1 admits them.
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
, scope AS (SELECT entry_group, aspect_types FROM import_scopes WHERE scope_id = 1)
, keyed AS (
  SELECT DISTINCT l.name, unnest(l.aspect_types) AS aspect_key
  FROM loaded l, scope s
  WHERE starts_with(l.name, s.entry_group || '/entries/')
)
SELECT aspect_key, count(DISTINCT name) AS entries,
       coalesce(list_contains((SELECT aspect_types FROM scope),
                'projects/' || regexp_extract(aspect_key, '^([^.]*)\.([^.]*)\.(.*)$', 1)
                || '/locations/' || regexp_extract(aspect_key, '^([^.]*)\.([^.]*)\.(.*)$', 2)
                || '/aspectTypes/' || regexp_extract(aspect_key, '^([^.]*)\.([^.]*)\.(.*)$', 3)), false) AS in_scope
FROM keyed
WHERE aspect_key <> 'catalog-types.global.schema'
  AND NOT regexp_full_match(aspect_key, '[^.]*\.[^.]*\.postgresql-(instance|database|schema|table|view)')
GROUP BY aspect_key

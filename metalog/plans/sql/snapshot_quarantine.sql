-- Stored lines that are not usable items, with the reason.
SELECT file_path, line_number, value,
       CASE WHEN trim(value) = '' THEN 'empty_line'
            WHEN NOT json_valid(value) THEN 'unparsable_json'
            WHEN json_type(value) <> 'OBJECT' THEN 'not_an_object'
            ELSE 'missing_entry_name' END AS reason
FROM catalog_snapshot
WHERE NOT CASE WHEN json_valid(value)
               THEN json_type(value) = 'OBJECT'
                    AND coalesce(json_type(value, '$.entry.name') = 'VARCHAR', false)
                    AND coalesce(json_extract_string(value, '$.entry.name') <> '', false)
               ELSE false END

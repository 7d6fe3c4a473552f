-- Each is_nullable value (NULL included), its field mode and its row count.
SELECT is_nullable,
       CASE WHEN is_nullable = 'YES' THEN 'NULLABLE' ELSE 'REQUIRED' END AS mode,
       count(*) AS rows
FROM info_columns
GROUP BY is_nullable

-- Each listed bundle file that the ledger lacks.
SELECT name AS file_name, min(listed_at) AS first_listed_at
FROM source_listing
WHERE type = 'file' AND ends_with(name, '.json') AND name NOT IN (SELECT file_name FROM processed_files)
GROUP BY name

-- Each bundle file that the source has listed.
SELECT name AS file_name, min(listed_at) AS first_listed_at
FROM source_listing
WHERE type = 'file' AND ends_with(name, '.json')
GROUP BY name

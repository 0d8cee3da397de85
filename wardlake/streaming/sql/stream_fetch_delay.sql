-- Each pending name's download delay once all rows have arrived.
WITH pending AS (
    SELECT name AS file_name, min(listed_at) AS first_listed_at
    FROM source_listing
    WHERE type = 'file' AND ends_with(name, '.json') AND name NOT IN (SELECT file_name FROM processed_files)
    GROUP BY name
)
SELECT p.file_name, first_listed_at, min(arrived_at) AS first_arrived_at,
    (epoch_us(min(arrived_at)) - epoch_us(first_listed_at)) // 1000000 AS delay_seconds,
    coalesce(delay_seconds > 3600, true) AS overdue
FROM pending AS p LEFT JOIN bundle_files AS b ON b.file_name = p.file_name AND arrived_at >= first_listed_at
GROUP BY p.file_name, first_listed_at

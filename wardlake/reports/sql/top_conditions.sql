-- The ten conditions with most rows.
SELECT condition_text, count(*) AS count FROM conditions GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10

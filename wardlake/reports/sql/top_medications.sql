-- The ten medications with most rows.
SELECT medication_text, count(*) AS count FROM medications GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10

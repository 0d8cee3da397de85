-- Each label that is published or due, with its state.
WITH live AS (
    SELECT 'aggregated_conditions' AS table_name, condition_text AS label, count(*) AS count
    FROM conditions GROUP BY ALL
    UNION ALL SELECT 'aggregated_medications', medication_text, count(*) FROM medications GROUP BY ALL
    UNION ALL SELECT 'gender_stats', gender, count(*) FROM patients GROUP BY ALL
), due AS (
    SELECT * FROM live
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count DESC, label) <= 10
        OR table_name = 'gender_stats'
), published AS (
    SELECT 'aggregated_conditions' AS table_name, condition_text AS label, count, ingested_at
    FROM aggregated_conditions
    UNION ALL SELECT 'aggregated_medications', * FROM aggregated_medications
    UNION ALL SELECT 'gender_stats', * FROM gender_stats
)
SELECT k.table_name, k.label, p.count AS published_count, coalesce(l.count, 0) AS live_count,
    CASE
        WHEN p.count IS NULL THEN 'missing'
        WHEN d.count IS NULL THEN 'obsolete'
        WHEN p.count = d.count THEN 'current'
        ELSE 'outdated'
    END AS state
FROM (SELECT table_name, label FROM published UNION SELECT table_name, label FROM due) AS k
LEFT JOIN published AS p ON p.table_name = k.table_name AND p.label IS NOT DISTINCT FROM k.label
LEFT JOIN due AS d ON d.table_name = k.table_name AND d.label IS NOT DISTINCT FROM k.label
LEFT JOIN live AS l ON l.table_name = k.table_name AND l.label IS NOT DISTINCT FROM k.label

-- The summary tables after the current top lists and gender counts are merged in.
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
SELECT coalesce(p.table_name, n.table_name) AS table_name, coalesce(p.label, n.label) AS label,
    coalesce(n.count, p.count) AS count,
    coalesce(p.ingested_at, TIMESTAMPTZ '2025-01-11 00:00:00+00') AS ingested_at
FROM published AS p
FULL JOIN due AS n ON p.table_name = n.table_name AND p.label IS NOT DISTINCT FROM n.label

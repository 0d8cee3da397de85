-- The seven tables once the patients with no row since the cut-off are erased and the summaries are upserted.
WITH clinical AS (
    SELECT 'patients' AS table_name, NULL::BIGINT AS id, patient_id AS item, gender AS detail, ingested_at FROM patients
    UNION ALL SELECT 'conditions', * FROM conditions
    UNION ALL SELECT 'medications', * FROM medications
), remaining AS (
    SELECT * FROM clinical
    QUALIFY item IS NULL OR max(ingested_at) OVER (PARTITION BY item) >= TIMESTAMPTZ '2024-04-01 00:00:00+00'
), due AS (
    SELECT if(table_name = 'patients', 'gender_stats', 'aggregated_' || table_name) AS summary, detail AS label,
        count(*) AS count
    FROM remaining
    GROUP BY table_name, detail
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, detail) <= 10 OR table_name = 'patients'
), published AS (
    SELECT 'aggregated_conditions' AS summary, condition_text AS label, count, ingested_at FROM aggregated_conditions
    UNION ALL SELECT 'aggregated_medications', * FROM aggregated_medications
    UNION ALL SELECT 'gender_stats', * FROM gender_stats
)
SELECT table_name, id, item, detail, NULL::BIGINT AS count, ingested_at FROM remaining
UNION ALL SELECT 'processed_files', NULL, file_name, NULL, NULL, ingested_at FROM processed_files
UNION ALL SELECT coalesce(p.summary, n.summary), NULL, coalesce(p.label, n.label), NULL, coalesce(n.count, p.count),
    coalesce(p.ingested_at, TIMESTAMPTZ '2025-01-11 00:00:00+00')
FROM published AS p
FULL JOIN due AS n ON p.summary = n.summary AND p.label IS NOT DISTINCT FROM n.label

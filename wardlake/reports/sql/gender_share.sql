-- The gender split of every cohort, in counts and percent.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), splits AS (
    SELECT kind, fact_text, gender, count(*) AS count
    FROM (SELECT DISTINCT kind, fact_text, patient_id FROM facts) JOIN patients USING (patient_id)
    GROUP BY ALL
)
SELECT *, floor(1000 * count / total + 0.5) / 10 AS pct
FROM (SELECT *, CAST(sum(count) OVER (PARTITION BY kind, fact_text) AS BIGINT) AS total FROM splits)

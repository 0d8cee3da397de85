-- The number of rows of every condition and medication.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
)
SELECT kind, fact_text, count(*) AS count FROM facts GROUP BY ALL

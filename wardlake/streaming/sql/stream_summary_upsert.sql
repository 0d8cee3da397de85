-- Every text's rows and load times once all facts have arrived.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
)
SELECT kind, fact_text, count(*) AS count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM facts
GROUP BY ALL

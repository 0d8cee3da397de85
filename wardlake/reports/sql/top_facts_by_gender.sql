-- The ten texts with most rows within each gender.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
)
SELECT kind, gender,
    CAST(row_number() OVER (PARTITION BY kind, gender ORDER BY count(*) DESC, fact_text) AS INTEGER) AS position,
    fact_text, count(*) AS count
FROM facts JOIN (SELECT DISTINCT patient_id, gender FROM patients) USING (patient_id)
GROUP BY kind, gender, fact_text
QUALIFY position <= 10

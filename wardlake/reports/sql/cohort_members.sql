-- The patients behind each top-ten text.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), ranked AS (
    SELECT kind, fact_text, count(*) AS count,
        CAST(row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, fact_text) AS INTEGER) AS position
    FROM facts
    GROUP BY kind, fact_text
)
SELECT kind, fact_text, patient_id, gender, count(*) AS n_rows, min(ingested_at) AS first_ingested_at
FROM facts
JOIN ranked USING (kind, fact_text)
JOIN (SELECT DISTINCT patient_id, gender FROM patients) USING (patient_id)
WHERE position <= 10
GROUP BY ALL

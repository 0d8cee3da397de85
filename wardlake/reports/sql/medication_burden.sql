-- The patients of each gender by their number of different medications.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), records AS (
    SELECT kind, patient_id AS owner, count(DISTINCT fact_text) AS n_texts FROM facts GROUP BY ALL
)
SELECT gender,
    CASE WHEN m.n_texts >= 10 THEN '10+' WHEN m.n_texts >= 5 THEN '5-9' WHEN m.n_texts >= 1 THEN '1-4' ELSE '0' END
        AS band,
    count(*) AS n_patients, count(*) / sum(count(*)) OVER (PARTITION BY gender) AS share,
    avg(coalesce(c.n_texts, 0)) AS mean_conditions
FROM patients
LEFT JOIN records AS c ON c.owner = patient_id AND c.kind = 'condition'
LEFT JOIN records AS m ON m.owner = patient_id AND m.kind = 'medication'
GROUP BY gender, band

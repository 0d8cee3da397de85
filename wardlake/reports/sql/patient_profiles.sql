-- The size and the most frequent texts of each patient's record.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), records AS (
    SELECT kind, patient_id AS owner, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_texts,
        first(fact_text ORDER BY n DESC, fact_text) AS top_text
    FROM (SELECT kind, patient_id, fact_text, count(*) AS n FROM facts GROUP BY ALL)
    GROUP BY kind, patient_id
)
SELECT patient_id, gender,
    coalesce(c.n_rows, 0) AS n_conditions, coalesce(m.n_rows, 0) AS n_medications,
    coalesce(c.n_texts, 0) AS distinct_conditions, coalesce(m.n_texts, 0) AS distinct_medications,
    c.top_text AS top_condition, m.top_text AS top_medication
FROM patients
LEFT JOIN records AS c ON c.owner = patient_id AND c.kind = 'condition'
LEFT JOIN records AS m ON m.owner = patient_id AND m.kind = 'medication'

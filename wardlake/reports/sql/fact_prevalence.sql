-- Every text counted and ranked by rows and by patients.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), splits AS (
    SELECT kind, fact_text, gender, count(*) AS count
    FROM (SELECT DISTINCT kind, fact_text, patient_id FROM facts) JOIN patients USING (patient_id)
    GROUP BY ALL
), counts AS (
    SELECT kind, fact_text, n_rows, CAST(coalesce(n, 0) AS BIGINT) AS n_patients
    FROM (SELECT kind, fact_text, count(*) AS n_rows FROM facts GROUP BY ALL)
    LEFT JOIN (SELECT kind, fact_text, sum(count) AS n FROM splits GROUP BY ALL) USING (kind, fact_text)
)
SELECT *, n_patients / (SELECT nullif(count(*), 0) FROM patients) AS prevalence,
    CAST(rank() OVER (PARTITION BY kind ORDER BY n_rows DESC) AS INTEGER) AS row_rank,
    CAST(rank() OVER (PARTITION BY kind ORDER BY n_patients DESC) AS INTEGER) AS patient_rank
FROM counts

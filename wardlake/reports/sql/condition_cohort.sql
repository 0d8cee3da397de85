-- The patients who have the most frequent condition.
SELECT patient_id, gender, ingested_at
FROM patients
WHERE patient_id IN (
    SELECT patient_id FROM conditions
    WHERE condition_text = (
        SELECT condition_text FROM conditions GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )
)

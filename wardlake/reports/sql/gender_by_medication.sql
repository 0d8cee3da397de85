-- The gender split of the patients who have the most frequent medication.
SELECT gender, count(*) AS count
FROM patients
WHERE patient_id IN (
    SELECT patient_id FROM medications
    WHERE medication_text = (
        SELECT medication_text FROM medications GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )
)
GROUP BY gender

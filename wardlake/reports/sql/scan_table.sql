-- Every stored row, without the generated ids.
WITH stored AS (
    SELECT 'patients' AS table_name, patient_id AS item, gender AS detail, ingested_at FROM patients
    UNION ALL SELECT 'conditions', patient_id, condition_text, ingested_at FROM conditions
    UNION ALL SELECT 'medications', patient_id, medication_text, ingested_at FROM medications
    UNION ALL SELECT 'processed_files', file_name, NULL, ingested_at FROM processed_files
)
SELECT * FROM stored

-- The rows of a freshly migrated target.
WITH stored AS (
    SELECT 'patients' AS table_name, patient_id AS item, gender AS detail, ingested_at FROM patients
    UNION ALL SELECT 'conditions', patient_id, condition_text, ingested_at FROM conditions
    UNION ALL SELECT 'medications', patient_id, medication_text, ingested_at FROM medications
    UNION ALL SELECT 'processed_files', file_name, NULL, ingested_at FROM processed_files
), flagged AS (
    SELECT *,
        table_name = 'processed_files'
            OR coalesce(item IN (SELECT patient_id FROM patients WHERE patient_id <> ''), false) AS is_kept
    FROM stored
)
SELECT table_name, nullif(translate(item, chr(13) || chr(10), '  '), '') AS item,
    nullif(translate(detail, chr(13) || chr(10), '  '), '') AS detail, ingested_at
FROM flagged
WHERE is_kept

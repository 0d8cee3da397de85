-- The genders and texts whose counts a migration changes.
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
), sides AS (
    SELECT table_name, detail, 'source' AS side FROM flagged
    UNION ALL SELECT table_name, detail, 'set aside' FROM flagged WHERE NOT is_kept
    UNION ALL
    SELECT table_name, nullif(translate(detail, chr(13) || chr(10), '  '), ''), 'target' FROM flagged WHERE is_kept
)
SELECT table_name, detail, count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'set aside') AS set_aside_rows, count(*) FILTER (side = 'target') AS target_rows
FROM sides
WHERE table_name <> 'processed_files'
GROUP BY table_name, detail
HAVING source_rows <> target_rows OR set_aside_rows > 0

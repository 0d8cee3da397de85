-- Whether each of the four tables, all present here, holds rows.
WITH sizes AS (
    SELECT 'patients' AS table_name, count(*) AS n_rows FROM patients
    UNION ALL SELECT 'conditions', count(*) FROM conditions
    UNION ALL SELECT 'medications', count(*) FROM medications
    UNION ALL SELECT 'processed_files', count(*) FROM processed_files
)
SELECT table_name, true AS present, n_rows > 0 AS has_rows, n_rows FROM sizes

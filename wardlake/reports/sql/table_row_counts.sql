-- The rows of each stored table and their total.
WITH sizes AS (
    SELECT 'patients' AS table_name, count(*) AS n_rows FROM patients
    UNION ALL SELECT 'conditions', count(*) FROM conditions
    UNION ALL SELECT 'medications', count(*) FROM medications
    UNION ALL SELECT 'processed_files', count(*) FROM processed_files
)
SELECT * FROM sizes UNION ALL SELECT 'total', CAST(sum(n_rows) AS BIGINT) FROM sizes

-- Each table's new and accumulated rows for every day.
WITH stored AS (
    SELECT 'patients' AS table_name, patient_id AS item, gender AS detail, ingested_at FROM patients
    UNION ALL SELECT 'conditions', patient_id, condition_text, ingested_at FROM conditions
    UNION ALL SELECT 'medications', patient_id, medication_text, ingested_at FROM medications
    UNION ALL SELECT 'processed_files', file_name, NULL, ingested_at FROM processed_files
), loads AS (
    SELECT unnest([table_name, 'total']) AS table_name, CAST(timezone('UTC', ingested_at) AS DATE) AS load_date
    FROM stored
), calendar AS (
    SELECT unnest(['patients', 'conditions', 'medications', 'processed_files', 'total']) AS table_name,
        CAST(day AS DATE) AS load_date
    FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS day FROM loads)
)
SELECT table_name, load_date, coalesce(n, 0) AS n_rows,
    CAST(sum(coalesce(n, 0)) OVER (PARTITION BY table_name ORDER BY load_date) AS BIGINT) AS running_rows
FROM calendar LEFT JOIN (SELECT *, count(*) AS n FROM loads GROUP BY ALL) USING (table_name, load_date)

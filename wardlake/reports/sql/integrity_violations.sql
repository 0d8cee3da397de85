-- Every offending id with the number of rows that it affects.
WITH violations AS (
    SELECT 'invalid_patient_ids' AS check_name, patient_id FROM patients WHERE coalesce(patient_id, '') = ''
    UNION ALL
    SELECT 'orphan_conditions', patient_id FROM conditions ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'orphan_medications', patient_id FROM medications ANTI JOIN patients USING (patient_id)
)
SELECT check_name, patient_id, count(*) AS n_rows FROM violations GROUP BY ALL

-- The integrity checks and the verdict on migrating.
WITH violations AS (
    SELECT 'invalid_patient_ids' AS check_name, patient_id FROM patients WHERE coalesce(patient_id, '') = ''
    UNION ALL
    SELECT DISTINCT 'orphan_conditions', patient_id FROM conditions ANTI JOIN patients USING (patient_id)
    UNION ALL
    SELECT DISTINCT 'orphan_medications', patient_id FROM medications ANTI JOIN patients USING (patient_id)
), checks AS (
    SELECT check_name, coalesce(n, 0) AS violations, coalesce(ids, '[]') AS sample_ids,
        greatest(coalesce(n, 0) - 5, 0) AS remaining
    FROM (VALUES ('invalid_patient_ids'), ('orphan_conditions'), ('orphan_medications')) AS named (check_name)
    LEFT JOIN (
        SELECT check_name, count(*) AS n,
            CAST(to_json(list(patient_id ORDER BY patient_id NULLS FIRST)[:5]) AS VARCHAR) AS ids
        FROM violations
        GROUP BY check_name
    ) USING (check_name)
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS may_migrate FROM checks

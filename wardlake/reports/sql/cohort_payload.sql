-- The answer to every logged drill-down request.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), splits AS (
    SELECT kind, fact_text, gender, count(*) AS count
    FROM (SELECT DISTINCT kind, fact_text, patient_id FROM facts) JOIN patients USING (patient_id)
    GROUP BY ALL
), payloads AS (
    SELECT kind, fact_text, CAST(sum(count) AS BIGINT) AS n,
        CAST(to_json(list(gender ORDER BY gender NULLS FIRST)) AS VARCHAR) AS genders,
        CAST(to_json(list(count ORDER BY gender NULLS FIRST)) AS VARCHAR) AS sizes
    FROM splits
    GROUP BY kind, fact_text
)
SELECT DISTINCT request_id, if(kind IN ('condition', 'medication'), 200, 400) AS status,
    if(status = 200, coalesce(genders, '[]'), NULL) AS labels,
    if(status = 200, coalesce(sizes, '[]'), NULL) AS counts,
    if(status = 200, coalesce(n, 0), NULL) AS total
FROM drilldown_requests LEFT JOIN payloads USING (kind, fact_text)

-- Each top-ten list as two aligned JSON arrays.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), ranked AS (
    SELECT kind, fact_text, count(*) AS count,
        CAST(row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, fact_text) AS INTEGER) AS position
    FROM facts
    GROUP BY kind, fact_text
)
SELECT kind || 's' AS chart, coalesce(labels, '[]') AS labels, coalesce(counts, '[]') AS counts
FROM (VALUES ('condition'), ('medication')) AS kinds (kind)
LEFT JOIN (
    SELECT kind, CAST(to_json(list(fact_text ORDER BY position)) AS VARCHAR) AS labels,
        CAST(to_json(list(count ORDER BY position)) AS VARCHAR) AS counts
    FROM ranked
    WHERE position <= 10
    GROUP BY kind
) USING (kind)

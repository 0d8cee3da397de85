-- The female-to-male odds ratio of each text, with its 95% interval.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), splits AS (
    SELECT kind, fact_text, gender, count(*) AS count
    FROM (SELECT DISTINCT kind, fact_text, patient_id FROM facts) JOIN patients USING (patient_id)
    GROUP BY ALL
), cells AS (
    SELECT kind, fact_text,
        CAST(sum(if(gender = 'female', count, 0)) AS BIGINT) AS female,
        CAST(sum(if(gender = 'male', count, 0)) AS BIGINT) AS male
    FROM splits
    GROUP BY kind, fact_text
), smoothed AS (
    SELECT *, female + 0.5e0 AS a, male + 0.5e0 AS c,
        (SELECT count(patient_id) FROM patients WHERE gender = 'female') - female + 0.5e0 AS b,
        (SELECT count(patient_id) FROM patients WHERE gender = 'male') - male + 0.5e0 AS d
    FROM cells
)
SELECT kind, fact_text, female, male, a * d / (b * c) AS odds_ratio,
    odds_ratio * exp(-1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_low,
    odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_high
FROM smoothed
WHERE female + male >= 20

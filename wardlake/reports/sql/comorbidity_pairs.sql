-- Each common pair of conditions with its lift, by brute force.
WITH held AS (
    SELECT DISTINCT patient_id, condition_text FROM conditions WHERE patient_id IS NOT NULL
), population AS (
    SELECT count(DISTINCT patient_id) AS n FROM held
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY condition_text) AS n_text FROM held
)
SELECT a.condition_text AS condition_a, b.condition_text AS condition_b, count(*) AS n_both,
    a.n_text AS n_a, b.n_text AS n_b, count(*) * (SELECT n FROM population) / (a.n_text * b.n_text) AS lift
FROM sized AS a JOIN sized AS b ON a.patient_id = b.patient_id AND a.condition_text < b.condition_text
GROUP BY a.condition_text, b.condition_text, a.n_text, b.n_text
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT n FROM population)

-- The five leading medications of each common condition, by brute force.
WITH held AS (
    SELECT DISTINCT patient_id, condition_text FROM conditions WHERE patient_id IS NOT NULL
), population AS (
    SELECT count(DISTINCT patient_id) AS n FROM held
), common AS (
    SELECT *, count(*) OVER (PARTITION BY condition_text) AS n_condition
    FROM held
    QUALIFY n_condition >= 3 AND 1000 * n_condition >= (SELECT n FROM population)
), taken AS (
    SELECT *, count(*) OVER (PARTITION BY medication_text) AS n_takers
    FROM (SELECT DISTINCT patient_id, medication_text FROM medications SEMI JOIN held USING (patient_id))
), pairs AS (
    SELECT condition_text, medication_text, n_condition, n_takers, count(*) AS n_both
    FROM common JOIN taken USING (patient_id)
    GROUP BY ALL
)
SELECT condition_text,
    CAST(row_number() OVER (PARTITION BY condition_text ORDER BY n_both DESC, medication_text) AS INTEGER)
        AS position,
    medication_text, n_both, n_condition, n_both / n_condition AS share,
    n_both / n_condition / (n_takers / (SELECT n FROM population)) AS lift
FROM pairs
QUALIFY position <= 5

-- Both top-ten lists and the patients by gender.
WITH facts AS (
    SELECT 'condition' AS kind, id, patient_id, condition_text AS fact_text, ingested_at FROM conditions
    UNION ALL
    SELECT 'medication', id, patient_id, medication_text, ingested_at FROM medications
), ranked AS (
    SELECT kind, fact_text, count(*) AS count,
        CAST(row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, fact_text) AS INTEGER) AS position
    FROM facts
    GROUP BY kind, fact_text
), genders AS (
    SELECT if(count(*) > 0, count(*) FILTER (gender = 'male'), NULL) AS male,
        if(count(*) > 0, count(*) FILTER (gender = 'female'), NULL) AS female,
        count(gender) - male - female AS other
    FROM patients
)
SELECT kind || 's' AS section, position, fact_text AS label, count FROM ranked WHERE position <= 10
UNION ALL SELECT 'gender', 1, 'male', male FROM genders
UNION ALL SELECT 'gender', 2, 'female', female FROM genders
UNION ALL SELECT 'gender', 3, 'other', other FROM genders

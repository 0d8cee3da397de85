-- The patients of each gender.
SELECT gender, count(*) AS count FROM patients GROUP BY ALL

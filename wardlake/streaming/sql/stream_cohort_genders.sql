-- Every condition's distinct patients per gender once all rows have arrived.
SELECT condition_text, gender, count(DISTINCT patient_id) AS n_patients
FROM conditions JOIN patients USING (patient_id)
GROUP BY ALL

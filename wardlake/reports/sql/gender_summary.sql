-- Male, female and other patients; nulls if there are no patients.
SELECT if(count(*) > 0, count(*) FILTER (gender = 'male'), NULL) AS male,
    if(count(*) > 0, count(*) FILTER (gender = 'female'), NULL) AS female,
    count(gender) - male - female AS other
FROM patients

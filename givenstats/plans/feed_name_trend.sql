WITH {{CLASSIFIED}}
SELECT yob, sex_code AS sex, TRY_CAST(sum(total) AS INTEGER) AS total
FROM built WHERE nm_label = 'Alexa' AND yob >= 1880 GROUP BY yob, sex_code

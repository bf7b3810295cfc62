WITH {{CLASSIFIED}}
SELECT nm_label, sex_code, yob, st_abbr, CAST(total AS INTEGER) AS total FROM residuals

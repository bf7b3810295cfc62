WITH {{CLASSIFIED}}
SELECT nm_code, sex_code, yob, st_abbr, total FROM built

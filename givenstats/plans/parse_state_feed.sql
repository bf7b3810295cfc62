WITH {{CLASSIFIED}}
SELECT member, line_no, nm_label, sex_code, yob, st_abbr, total FROM sta

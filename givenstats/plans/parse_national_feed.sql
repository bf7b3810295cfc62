WITH {{CLASSIFIED}}
SELECT member, line_no, nm_label, sex_code, yob, total FROM nat

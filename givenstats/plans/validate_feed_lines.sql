WITH {{CLASSIFIED}}
SELECT member, line_no, line, reason FROM classified WHERE reason IS NOT NULL

WITH {{CLASSIFIED}}
SELECT nm_code, nm_label FROM codes

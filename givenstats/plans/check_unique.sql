SELECT 'nm_code' AS column_name, CAST(nm_code AS VARCHAR) AS bad_value, count(*) AS n_rows
FROM name_codes WHERE nm_code IS NOT NULL GROUP BY nm_code HAVING count(*) > 1
UNION ALL
SELECT 'nm_label', nm_label, count(*) FROM name_codes WHERE nm_label IS NOT NULL GROUP BY nm_label HAVING count(*) > 1

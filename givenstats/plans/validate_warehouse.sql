WITH
nn AS (SELECT * FROM (
  SELECT 'name_codes' AS table_name, 'nm_code' AS column_name, count(*) FILTER (WHERE nm_code IS NULL) AS nulls FROM name_codes
  UNION ALL SELECT 'name_codes', 'nm_label', count(*) FILTER (WHERE nm_label IS NULL) FROM name_codes
  UNION ALL SELECT 'registry_facts', 'nm_code', count(*) FILTER (WHERE nm_code IS NULL) FROM registry_facts
  UNION ALL SELECT 'registry_facts', 'sex_code', count(*) FILTER (WHERE sex_code IS NULL) FROM registry_facts
  UNION ALL SELECT 'registry_facts', 'yob', count(*) FILTER (WHERE yob IS NULL) FROM registry_facts
  UNION ALL SELECT 'registry_facts', 'total', count(*) FILTER (WHERE total IS NULL) FROM registry_facts
) WHERE nulls > 0), tb AS (SELECT table_name, column_name, bad_value, count(*) AS n_rows FROM (
  SELECT 'name_codes' AS table_name, 'nm_label' AS column_name, nm_label AS bad_value FROM name_codes WHERE length(rtrim(nm_label, ' ')) > 20
  UNION ALL SELECT 'registry_facts', 'sex_code', sex_code FROM registry_facts WHERE length(rtrim(sex_code, ' ')) > 1
  UNION ALL SELECT 'registry_facts', 'st_abbr', st_abbr FROM registry_facts WHERE length(rtrim(st_abbr, ' ')) > 2
  UNION ALL SELECT 'registry_facts', 'yob', CAST(yob AS VARCHAR) FROM registry_facts WHERE yob < -32768 OR yob > 32767
  UNION ALL SELECT 'registry_facts', 'total', CAST(total AS VARCHAR) FROM registry_facts WHERE total < -2147483648 OR total > 2147483647
) GROUP BY ALL),
un AS (SELECT 'nm_code' AS column_name, CAST(nm_code AS VARCHAR) AS bad_value, count(*) AS n_rows
FROM name_codes WHERE nm_code IS NOT NULL GROUP BY nm_code HAVING count(*) > 1
UNION ALL
SELECT 'nm_label', nm_label, count(*) FROM name_codes WHERE nm_label IS NOT NULL GROUP BY nm_label HAVING count(*) > 1),
v AS (
  SELECT 'name_fk' AS rule, (SELECT count(*) FROM (SELECT nm_code, sex_code, yob, st_abbr, total FROM registry_facts r WHERE NOT EXISTS (SELECT 1 FROM name_codes n WHERE n.nm_code = r.nm_code))) AS violations
  UNION ALL SELECT 'state_fk', (SELECT count(*) FROM (SELECT nm_code, sex_code, yob, st_abbr, total FROM registry_facts WHERE st_abbr IS NOT NULL AND st_abbr NOT IN (SELECT st_abbr FROM {{STATES}})))
  UNION ALL SELECT 'sex_domain', (SELECT count(*) FROM (SELECT nm_code, sex_code, yob, st_abbr, total FROM registry_facts WHERE sex_code IS NOT NULL AND sex_code NOT IN ('F', 'M')))
  UNION ALL SELECT 'unique', (SELECT coalesce(sum(n_rows), 0) FROM un)
  UNION ALL SELECT 'not_null', (SELECT coalesce(sum(nulls), 0) FROM nn)
  UNION ALL SELECT 'type_bounds', (SELECT coalesce(sum(n_rows), 0) FROM tb))
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v

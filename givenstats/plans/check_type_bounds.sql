SELECT table_name, column_name, bad_value, count(*) AS n_rows FROM (
  SELECT 'name_codes' AS table_name, 'nm_label' AS column_name, nm_label AS bad_value FROM name_codes WHERE length(rtrim(nm_label, ' ')) > 20
  UNION ALL SELECT 'registry_facts', 'sex_code', sex_code FROM registry_facts WHERE length(rtrim(sex_code, ' ')) > 1
  UNION ALL SELECT 'registry_facts', 'st_abbr', st_abbr FROM registry_facts WHERE length(rtrim(st_abbr, ' ')) > 2
  UNION ALL SELECT 'registry_facts', 'yob', CAST(yob AS VARCHAR) FROM registry_facts WHERE yob < -32768 OR yob > 32767
  UNION ALL SELECT 'registry_facts', 'total', CAST(total AS VARCHAR) FROM registry_facts WHERE total < -2147483648 OR total > 2147483647
) GROUP BY ALL

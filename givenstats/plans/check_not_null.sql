SELECT * FROM (
  SELECT 'name_codes' AS table_name, 'nm_code' AS column_name, count(*) FILTER (WHERE nm_code IS NULL) AS nulls FROM name_codes
  UNION ALL SELECT 'name_codes', 'nm_label', count(*) FILTER (WHERE nm_label IS NULL) FROM name_codes
  UNION ALL SELECT 'registry_facts', 'nm_code', count(*) FILTER (WHERE nm_code IS NULL) FROM registry_facts
  UNION ALL SELECT 'registry_facts', 'sex_code', count(*) FILTER (WHERE sex_code IS NULL) FROM registry_facts
  UNION ALL SELECT 'registry_facts', 'yob', count(*) FILTER (WHERE yob IS NULL) FROM registry_facts
  UNION ALL SELECT 'registry_facts', 'total', count(*) FILTER (WHERE total IS NULL) FROM registry_facts
) WHERE nulls > 0

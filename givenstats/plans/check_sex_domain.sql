SELECT nm_code, sex_code, yob, st_abbr, total FROM registry_facts WHERE sex_code IS NOT NULL AND sex_code NOT IN ('F', 'M')

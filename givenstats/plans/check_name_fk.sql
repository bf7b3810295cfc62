SELECT nm_code, sex_code, yob, st_abbr, total FROM registry_facts r WHERE NOT EXISTS (SELECT 1 FROM name_codes n WHERE n.nm_code = r.nm_code)

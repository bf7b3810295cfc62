SELECT nm_code, sex_code, yob, st_abbr, total FROM registry_facts WHERE st_abbr IS NOT NULL AND st_abbr NOT IN (SELECT st_abbr FROM {{STATES}})

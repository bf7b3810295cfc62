WITH num AS (
  SELECT r.st_abbr, n.nm_label, r.sex_code, sum(r.total) AS num
  FROM registry_facts r JOIN name_codes n ON r.nm_code = n.nm_code
  WHERE r.st_abbr IN (SELECT st_abbr FROM {{STATES}}) AND r.st_abbr <> 'DC' GROUP BY ALL),
den AS (SELECT st_abbr, sex_code, sum(total) AS den FROM registry_facts
        WHERE st_abbr IN (SELECT st_abbr FROM {{STATES}}) AND st_abbr <> 'DC' GROUP BY ALL)
SELECT lower(s.st_name) AS state, num.nm_label, num.sex_code,
       CASE WHEN den.den = 0 THEN NULL ELSE CAST(num.num AS DOUBLE) / CAST(den.den AS DOUBLE) END AS prop
FROM num JOIN den ON num.st_abbr = den.st_abbr AND num.sex_code = den.sex_code JOIN {{STATES_S}} ON s.st_abbr = num.st_abbr

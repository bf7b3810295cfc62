WITH num AS (
  SELECT r.st_abbr, sum(r.total) AS num FROM registry_facts r JOIN name_codes n ON r.nm_code = n.nm_code
  WHERE r.st_abbr IN (SELECT st_abbr FROM {{STATES}}) AND r.st_abbr <> 'DC' AND n.nm_label = 'Alexa' AND r.sex_code = 'F'
  GROUP BY r.st_abbr),
den AS (SELECT st_abbr, sum(total) AS den FROM registry_facts WHERE sex_code = 'F' GROUP BY st_abbr)
SELECT lower(s.st_name) AS state, CAST(num.num AS DOUBLE) / CAST(den.den AS DOUBLE) AS prop
FROM num JOIN den ON num.st_abbr = den.st_abbr JOIN {{STATES_S}} ON s.st_abbr = num.st_abbr

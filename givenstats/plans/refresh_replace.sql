WITH {{CLASSIFIED}}
SELECT 'names' AS table_name, (SELECT count(*) FROM codes) AS row_count, CAST(NULL AS BIGINT) AS total_sum
UNION ALL SELECT 'states', 51, NULL
UNION ALL SELECT 'registries', count(*), CAST(sum(total) AS BIGINT) FROM built

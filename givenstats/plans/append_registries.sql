SELECT * FROM registry_facts UNION ALL SELECT * FROM registry_facts

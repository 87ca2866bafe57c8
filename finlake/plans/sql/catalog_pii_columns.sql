-- Every catalogued field tagged exactly PII.
SELECT dataset_name, source, f.name AS field_name, f.type AS field_type
FROM (SELECT dataset_name, source, unnest(fields) AS f FROM data_catalog)
WHERE list_contains(f.tags, 'PII')

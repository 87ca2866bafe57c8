-- Catalog entries that do not fit their data: tagged columns missing from the source table,
-- sources that name no table, and entries without permissions.
WITH cols AS (
  SELECT 'players' AS source, column_name FROM (DESCRIBE players)
  UNION ALL SELECT 'player_transactions', column_name FROM (DESCRIBE player_transactions)
  UNION ALL SELECT 'originations', column_name FROM (DESCRIBE originations)
  UNION ALL SELECT 'loan_payments', column_name FROM (DESCRIBE loan_payments)
  UNION ALL SELECT 'loan_terms', column_name FROM (DESCRIBE loan_terms)
), tagged AS (
  SELECT dataset_name, source, f.name AS field_name
  FROM (SELECT dataset_name, source, unnest(fields) AS f FROM data_catalog)
  WHERE list_contains(f.tags, 'PII')
)
SELECT dataset_name, field_name, 'missing_column' AS problem FROM tagged t
WHERE t.source IN (SELECT source FROM cols)
  AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.source = t.source AND c.column_name = t.field_name)
UNION ALL
SELECT dataset_name, NULL, 'no_source' FROM data_catalog WHERE source NOT IN (SELECT source FROM cols)
UNION ALL
SELECT dataset_name, NULL, 'no_permissions' FROM data_catalog WHERE permissions IS NULL OR len(permissions) = 0

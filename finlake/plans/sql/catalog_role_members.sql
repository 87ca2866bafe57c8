-- Effective access of every principal named in the catalog, per dataset.
WITH m AS (
  SELECT dataset_name, p.role AS role, unnest(p.iam) AS principal
  FROM (SELECT dataset_name, unnest(permissions) AS p FROM data_catalog)
)
SELECT dataset_name, principal,
       CASE WHEN bool_or(role = 'masked') THEN 'masked' WHEN bool_or(role = 'unmasked') THEN 'clear' END AS access,
       bool_or(role = 'masked') AND bool_or(role = 'unmasked') AS inBoth,
       CAST(count(DISTINCT role) AS INTEGER) AS roles
FROM m WHERE principal IS NOT NULL GROUP BY dataset_name, principal

-- Loan ids found in more than one loan totals row.
WITH totals AS (
  SELECT DISTINCT originationId, clientId, registerDate
  FROM (SELECT originationId, clientId, registerDate, unnest(installments) AS e FROM originations)
)
SELECT originationId AS key, count(*) AS noOfDuplicates, 'fact_originations' AS tableName
FROM totals WHERE originationId IS NOT NULL GROUP BY originationId HAVING count(*) > 1

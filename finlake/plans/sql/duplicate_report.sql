-- Duplicate loan ids of the loan totals and duplicate payment ids of the payments, in one report.
WITH totals AS (
  SELECT DISTINCT originationId, clientId, registerDate
  FROM (SELECT originationId, clientId, registerDate, unnest(installments) AS e FROM originations)
)
SELECT originationId AS key, count(*) AS noOfDuplicates, 'fact_originations' AS tableName
FROM totals WHERE originationId IS NOT NULL GROUP BY originationId HAVING count(*) > 1
UNION ALL
SELECT paymentId, count(*), 'fact_payments' FROM loan_payments
WHERE paymentId IS NOT NULL GROUP BY paymentId HAVING count(*) > 1

-- Loan ids delivered more than once with differing content.
WITH per_content AS (
  SELECT originationId, clientId, registerDate, installments, count(*) AS n,
         min(arrivalTs) AS f, max(arrivalTs) AS l
  FROM originations WHERE originationId IS NOT NULL GROUP BY ALL
)
SELECT originationId, count(*) AS versions, CAST(sum(n) AS BIGINT) AS deliveries,
       min(f) AS firstArrival, max(l) AS lastArrival
FROM per_content GROUP BY originationId HAVING count(*) >= 2

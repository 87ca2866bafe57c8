-- Loan ids none of whose deliveries has a non-empty installment list.
SELECT originationId, count(*) AS deliveries,
       count(*) FILTER (WHERE installments IS NOT NULL AND len(installments) = 0) AS emptyLists,
       count(*) FILTER (WHERE installments IS NULL) AS nullLists
FROM originations WHERE originationId IS NOT NULL
GROUP BY originationId
HAVING count(*) FILTER (WHERE len(installments) > 0) = 0

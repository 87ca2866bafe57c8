-- Installment ids found more than once among flattened installments.
SELECT e.installmentId AS key, count(*) AS noOfDuplicates, 'fact_installments' AS tableName
FROM (SELECT unnest(installments) AS e FROM originations)
WHERE e.installmentId IS NOT NULL GROUP BY e.installmentId HAVING count(*) > 1

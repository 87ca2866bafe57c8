-- Payment events per installment in order of arrival, with what it had received right after each.
WITH events AS (
  SELECT DISTINCT tableName, paymentId, installmentId, arrivalTs, paymentDate, CASE WHEN regexp_full_match(translate(paymentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(paymentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS paymentValue
  FROM (SELECT 'loan_payments' AS tableName, * FROM loan_payments UNION ALL SELECT 'collection_payments', * FROM collection_payments)
  WHERE corruptRecord IS NULL AND paymentId IS NOT NULL AND installmentId IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY arrivalTs, tableName, paymentId) AS n,
         row_number() OVER (PARTITION BY installmentId ORDER BY arrivalTs, tableName, paymentId) AS eventNumber,
         lead(arrivalTs) OVER (PARTITION BY tableName, paymentId ORDER BY arrivalTs) AS replaced FROM events
), replaced AS (
  SELECT o.*, r.n AS until FROM ordered o
  LEFT JOIN ordered r ON r.tableName = o.tableName AND r.paymentId = o.paymentId AND r.arrivalTs = o.replaced
)
SELECT e.installmentId, e.eventNumber, e.tableName, e.paymentId,
       e.arrivalTs, e.paymentDate, e.paymentValue, CAST(coalesce(sum(p.paymentValue), 0) AS DECIMAL(38,8)) AS runningPaid
FROM replaced e JOIN replaced p ON p.installmentId = e.installmentId AND p.n <= e.n AND (p.until IS NULL OR p.until > e.n)
GROUP BY ALL

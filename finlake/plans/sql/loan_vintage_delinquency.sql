-- Late share of installments settled by 2024-12-31, per register month of the current loan.
WITH cur AS (
  SELECT originationId, arg_max(struct_pack(registerDate, installments), arrivalTs) AS r
  FROM originations WHERE originationId IS NOT NULL GROUP BY originationId
), inst AS (
  SELECT originationId, CAST(date_trunc('month', r.registerDate) AS DATE) AS vintage_month, unnest(r.installments) AS e
  FROM cur WHERE r.registerDate IS NOT NULL
), settled AS (
  SELECT originationId, vintage_month, e.installmentId AS installmentId, e.dueDate AS dueDate FROM inst
  WHERE e IS NOT NULL AND e.installmentId IS NOT NULL AND e.dueDate + 30 <= DATE '2024-12-31'
), pays AS (
  SELECT paymentId, arg_max(struct_pack(installmentId, paymentDate), arrivalTs) AS r
  FROM loan_payments WHERE corruptRecord IS NULL AND paymentId IS NOT NULL GROUP BY paymentId
), first_paid AS (
  SELECT r.installmentId AS installmentId, min(r.paymentDate) AS paid FROM pays
  WHERE r.paymentDate IS NOT NULL AND r.paymentDate <= DATE '2024-12-31' GROUP BY 1
)
SELECT vintage_month, count(DISTINCT originationId) AS loans, count(*) AS installments_due,
       count(*) FILTER (WHERE f.paid IS NULL OR f.paid > s.dueDate + 30) AS late_installments,
       (count(*) FILTER (WHERE f.paid IS NULL OR f.paid > s.dueDate + 30))::DOUBLE / count(*) AS late_rate
FROM settled s LEFT JOIN first_paid f USING (installmentId)
GROUP BY vintage_month

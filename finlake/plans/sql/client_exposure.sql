-- Loans, scheduled total, paid and remaining balance per borrower as of 2024-12-31.
WITH cur AS (
  SELECT originationId, arg_max(struct_pack(clientId, installments), arrivalTs) AS r
  FROM originations WHERE originationId IS NOT NULL GROUP BY originationId
), elems AS (
  SELECT originationId, r.clientId AS clientId, unnest(r.installments) AS e FROM cur
), inst AS (
  SELECT originationId, any_value(clientId) AS clientId, e.installmentId AS installmentId,
         min(e.dueDate) AS dueDate, CAST(sum(CASE WHEN regexp_full_match(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END) AS DECIMAL(38,8)) AS amountDue
  FROM elems WHERE e IS NOT NULL AND e.installmentId IS NOT NULL
  GROUP BY originationId, e.installmentId
), pays AS (
  SELECT paymentId, arg_max(struct_pack(installmentId, paymentDate, paymentValue), arrivalTs) AS r
  FROM loan_payments WHERE corruptRecord IS NULL AND paymentId IS NOT NULL GROUP BY paymentId
), parsed AS (
  SELECT paymentId, r.installmentId AS installmentId, r.paymentDate AS paymentDate, CASE WHEN regexp_full_match(translate(r.paymentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(r.paymentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS amount
  FROM pays
), paid AS (
  SELECT installmentId, sum(amount) AS amountPaid FROM parsed
  WHERE paymentDate <= DATE '2024-12-31' AND amount IS NOT NULL GROUP BY installmentId
), status AS (
  SELECT i.originationId, i.clientId, i.installmentId, i.dueDate, i.amountDue,
         CAST(coalesce(p.amountPaid, 0) AS DECIMAL(38,8)) AS amountPaid,
         CASE WHEN i.amountDue IS NULL THEN 'unknown'
              WHEN coalesce(p.amountPaid, 0) >= i.amountDue THEN 'paid'
              WHEN coalesce(p.amountPaid, 0) > 0 THEN 'partial'
              WHEN i.dueDate <= DATE '2024-12-31' THEN 'overdue'
              ELSE 'not_due' END AS status
  FROM inst i LEFT JOIN paid p ON p.installmentId = i.installmentId
), balance AS (
  SELECT originationId, any_value(clientId) AS clientId,
         CAST(coalesce(sum(amountDue), 0) AS DECIMAL(38,8)) AS scheduled,
         CAST(coalesce(sum(amountDue) FILTER (WHERE dueDate <= DATE '2024-12-31'), 0) AS DECIMAL(38,8)) AS dueToDate,
         CAST(coalesce(sum(amountPaid), 0) AS DECIMAL(38,8)) AS paidToDate
  FROM status GROUP BY originationId
)
SELECT clientId, count(*) AS loans, CAST(sum(scheduled) AS DECIMAL(38,8)) AS scheduled, CAST(sum(paidToDate) AS DECIMAL(38,8)) AS paidToDate, CAST(sum(scheduled - paidToDate) AS DECIMAL(38,8)) AS balance FROM balance WHERE clientId IS NOT NULL GROUP BY clientId

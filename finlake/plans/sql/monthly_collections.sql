-- Installment amounts falling due against payment amounts collected, per month.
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
), expected AS (
  SELECT CAST(date_trunc('month', e.dueDate) AS DATE) AS month, sum(CASE WHEN regexp_full_match(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END) AS v
  FROM elems WHERE e IS NOT NULL AND e.dueDate IS NOT NULL GROUP BY 1
), collected AS (
  SELECT CAST(date_trunc('month', paymentDate) AS DATE) AS month, sum(amount) AS v
  FROM parsed WHERE paymentDate IS NOT NULL GROUP BY 1
)
SELECT coalesce(e.month, c.month) AS month,
       CAST(coalesce(e.v, 0) AS DECIMAL(38,8)) AS expected,
       CAST(coalesce(c.v, 0) AS DECIMAL(38,8)) AS collected
FROM expected e FULL JOIN collected c ON c.month = e.month

-- Loans by past-due bucket at each month end of 2024 and a month earlier.
WITH cur AS (
  SELECT originationId, arg_max(struct_pack(clientId, registerDate, installments), arrivalTs) AS r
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
), dates AS (
  SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) - INTERVAL 1 DAY AS DATE) AS d
), paid AS (
  SELECT d, installmentId, sum(amount) AS paid FROM parsed JOIN dates ON paymentDate <= d GROUP BY ALL
), buckets AS (
  SELECT d, originationId, CASE WHEN dpd IS NULL OR dpd <= 0 THEN 'current' WHEN dpd <= 30 THEN '1-30' WHEN dpd <= 60 THEN '31-60'
                                WHEN dpd <= 90 THEN '61-90' ELSE '91+' END AS bucket
  FROM (
    SELECT d, i.originationId, date_diff('day', min(dueDate) FILTER (WHERE dueDate <= d AND coalesce(p.paid, 0) < amountDue), d) AS dpd
    FROM inst i CROSS JOIN dates LEFT JOIN paid p USING (d, installmentId) GROUP BY d, i.originationId)
), moves AS (
  SELECT n.d AS month_end, b.bucket AS from_bucket, n.bucket AS to_bucket, count(*) AS loans
  FROM buckets b JOIN buckets n ON n.originationId = b.originationId AND n.d = last_day(b.d + INTERVAL 1 DAY)
  JOIN cur ON cur.originationId = b.originationId AND cur.r.registerDate <= b.d
  GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_end, from_bucket) AS rate FROM moves

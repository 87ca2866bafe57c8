-- First arrival of each payment id.
SELECT paymentId, r.installmentId, r.paymentDate, r.paymentValue, r.arrivalTs
FROM (
  SELECT paymentId, arg_min(struct_pack(installmentId, paymentDate, paymentValue := CASE WHEN regexp_full_match(translate(paymentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(paymentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END, arrivalTs), arrivalTs) AS r
  FROM loan_payments WHERE paymentId IS NOT NULL GROUP BY paymentId
)

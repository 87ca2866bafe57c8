-- Valid payments naming an installment that no loan record contains.
WITH ids AS (SELECT DISTINCT e.installmentId AS id FROM (SELECT unnest(installments) AS e FROM originations))
SELECT paymentId, installmentId, paymentDate, CASE WHEN regexp_full_match(translate(paymentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(paymentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS paymentValue
FROM loan_payments p
WHERE corruptRecord IS NULL AND installmentId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = p.installmentId)

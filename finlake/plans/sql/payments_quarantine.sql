-- Payment records that fail a rule, with the first rule they fail.
WITH ids AS (SELECT DISTINCT e.installmentId AS id FROM (SELECT unnest(installments) AS e FROM originations))
SELECT paymentId, arrivalTs, reason FROM (
  SELECT paymentId, arrivalTs,
         CASE WHEN corruptRecord IS NOT NULL THEN 'corrupt'
              WHEN paymentId IS NULL OR installmentId IS NULL THEN 'missing_id'
              WHEN paymentDate IS NULL THEN 'bad_date'
              WHEN paymentValue IS NULL OR NOT regexp_full_match(translate(coalesce(paymentValue, ''), '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN 'bad_amount'
              WHEN NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = p.installmentId) THEN 'unknown_installment'
         END AS reason
  FROM loan_payments p
) WHERE reason IS NOT NULL

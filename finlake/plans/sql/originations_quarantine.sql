-- Loan records that fail a rule, with the first rule they fail.
SELECT originationId, arrivalTs, reason FROM (
  SELECT originationId, arrivalTs,
         CASE WHEN corruptRecord IS NOT NULL THEN 'corrupt'
              WHEN originationId IS NULL OR clientId IS NULL THEN 'missing_id'
              WHEN registerDate IS NULL THEN 'bad_date'
              WHEN installments IS NULL OR len(installments) = 0 THEN 'no_installments'
              WHEN list_bool_or(list_transform(installments, lambda e: e IS NULL OR e.installmentId IS NULL
                   OR e.dueDate IS NULL OR e.installmentValue IS NULL OR NOT regexp_full_match(translate(coalesce(e.installmentValue, ''), '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))) THEN 'bad_installment'
         END AS reason
  FROM originations
) WHERE reason IS NOT NULL

-- The four payment fields with the amount text parsed.
SELECT paymentId, installmentId, paymentDate, CASE WHEN regexp_full_match(translate(paymentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(paymentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS paymentValue FROM loan_payments

-- Value of each loan: the sum of its parsed installment amounts per loan, client and register date.
WITH flat AS (
  SELECT originationId, clientId, registerDate, CASE WHEN regexp_full_match(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS v
  FROM (SELECT originationId, clientId, registerDate, unnest(installments) AS e FROM originations)
)
SELECT originationId, clientId, registerDate, CAST(sum(v) AS DECIMAL(38,8)) AS value
FROM flat GROUP BY ALL

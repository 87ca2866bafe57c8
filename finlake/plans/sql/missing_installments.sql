-- Loan totals rows without installments, or paired with each installment of unknown amount.
WITH flat AS (
  SELECT originationId, clientId, registerDate, CASE WHEN regexp_full_match(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS v
  FROM (SELECT originationId, clientId, registerDate, unnest(installments) AS e FROM originations)
), totals AS (
  SELECT originationId, clientId, registerDate, CAST(sum(v) AS DECIMAL(38,8)) AS value FROM flat GROUP BY ALL
)
SELECT t.originationId, t.clientId, t.registerDate, t.value, CAST(f.v AS DECIMAL(38,8)) AS installmentValue
FROM totals t LEFT JOIN flat f ON f.originationId = t.originationId
WHERE f.v IS NULL

-- One record per loan key with its flat installments nested, ordered by due date then id, NULLs last.
WITH flat AS (
  SELECT originationId, clientId, registerDate, e.installmentId AS installmentId, e.dueDate AS dueDate,
         CASE WHEN regexp_full_match(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(translate(e.installmentValue, '０１２３４５６７８９', '0123456789'), E' \t\n\r') AS DECIMAL(38,8)) END AS installmentValue
  FROM (SELECT originationId, clientId, registerDate, unnest(installments) AS e FROM originations)
)
SELECT originationId, clientId, registerDate,
       list(struct_pack(installmentId, dueDate, installmentValue)
            ORDER BY dueDate ASC NULLS LAST, installmentId ASC NULLS LAST, installmentValue ASC NULLS FIRST) AS installments
FROM flat GROUP BY ALL

-- Contact data in the text columns of catalogued datasets, and whether the catalog tags them.
WITH values AS (
  SELECT 'players' AS source, 'name' AS column_name, name AS v FROM players UNION ALL
  SELECT 'players' AS source, 'surname' AS column_name, surname AS v FROM players UNION ALL
  SELECT 'players' AS source, 'email' AS column_name, email AS v FROM players UNION ALL
  SELECT 'players' AS source, 'phone' AS column_name, phone AS v FROM players UNION ALL
  SELECT 'players' AS source, 'birthDate' AS column_name, birthDate AS v FROM players UNION ALL
  SELECT 'players' AS source, 'country' AS column_name, country AS v FROM players UNION ALL
  SELECT 'player_transactions' AS source, 'transaction_type' AS column_name, transaction_type AS v FROM player_transactions UNION ALL
  SELECT 'originations' AS source, 'originationId' AS column_name, originationId AS v FROM originations UNION ALL
  SELECT 'originations' AS source, 'clientId' AS column_name, clientId AS v FROM originations UNION ALL
  SELECT 'originations' AS source, 'corruptRecord' AS column_name, corruptRecord AS v FROM originations UNION ALL
  SELECT 'loan_payments' AS source, 'paymentId' AS column_name, paymentId AS v FROM loan_payments UNION ALL
  SELECT 'loan_payments' AS source, 'installmentId' AS column_name, installmentId AS v FROM loan_payments UNION ALL
  SELECT 'loan_payments' AS source, 'paymentValue' AS column_name, paymentValue AS v FROM loan_payments UNION ALL
  SELECT 'loan_payments' AS source, 'corruptRecord' AS column_name, corruptRecord AS v FROM loan_payments
), trimmed AS (
  SELECT source, column_name, trim(v, E' \t\n\r\x0b\x0c') AS v FROM values
), counts AS (
  SELECT source, column_name, count(*) FILTER (WHERE v <> '') AS filled,
         count(*) FILTER (WHERE NOT regexp_matches(v, '\s') AND length(v) - length(replace(v, '@', '')) = 1
                            AND strpos(v, '@') > 1 AND regexp_matches(split_part(v, '@', 2), '.\..')) AS emails,
         count(*) FILTER (WHERE regexp_full_match(v, '[-0-9 +()]+') AND length(regexp_replace(v, '[^0-9]', '', 'g')) BETWEEN 9 AND 15) AS phones
  FROM trimmed GROUP BY ALL
), found AS (
  SELECT c.dataset_name, n.*,
         coalesce(len(list_filter(c.fields, lambda f: f.name = n.column_name AND coalesce(list_contains(f.tags, 'PII'), false))) > 0, false) AS tagged
  FROM data_catalog c JOIN counts n USING (source)
)
SELECT dataset_name, column_name, filled, emails, phones, tagged,
       NOT tagged AND filled > 0 AND (2 * emails >= filled OR 2 * phones >= filled) AS unmasked
FROM found

-- Rows each fact table holds after the streaming load drains its inputs.
SELECT 'fact_payments' AS tableName, count(*) AS noOfRecords FROM loan_payments
UNION ALL
SELECT 'fact_installments', count(*) FROM (SELECT unnest(installments) FROM originations)
UNION ALL
SELECT 'fact_originations', count(*) FROM (
  SELECT DISTINCT originationId, clientId, registerDate
  FROM (SELECT originationId, clientId, registerDate, unnest(installments) AS e FROM originations))

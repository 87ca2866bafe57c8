-- Records that landed more than two days after their business time.
WITH lag AS (
  SELECT 'originations' AS tableName, originationId AS id,
         timezone('UTC', CAST(registerDate AS TIMESTAMP)) AS businessTime, arrivalTs AS arrivalTime
  FROM originations WHERE registerDate IS NOT NULL
  UNION ALL
  SELECT 'loan_payments', paymentId, timezone('UTC', CAST(paymentDate AS TIMESTAMP)), arrivalTs
  FROM loan_payments WHERE paymentDate IS NOT NULL
  UNION ALL
  SELECT 'player_transactions', CAST(transaction_id AS VARCHAR), timezone('UTC', transaction_date), loaded_at
  FROM player_transactions WHERE transaction_date IS NOT NULL
)
SELECT tableName, id, businessTime, arrivalTime,
       CAST(floor((epoch_us(arrivalTime) - epoch_us(businessTime)) / 86400000000) AS INTEGER) AS lagDays
FROM lag WHERE epoch_us(arrivalTime) - epoch_us(businessTime) > 2 * 86400000000

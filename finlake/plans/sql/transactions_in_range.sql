-- Raw transactions whose calendar day is within 2024-04-01 .. 2024-04-30.
SELECT * FROM player_transactions
WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'

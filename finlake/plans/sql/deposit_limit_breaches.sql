-- Deposits that bring their player's total over the preceding 24 hours above 300.
WITH cur AS (
  SELECT transaction_id, arg_max(struct_pack(player_id, transaction_date, transaction_type, amount := transaction_amount_EUR), loaded_at) AS r
  FROM player_transactions GROUP BY transaction_id
), deposits AS (
  SELECT transaction_id, r.player_id AS player_id, r.transaction_date AS transaction_date, r.amount AS amount
  FROM cur
  WHERE lower(trim(r.transaction_type, E' \t\n\r\x0b\x0c')) = 'deposit' AND r.player_id IS NOT NULL AND r.amount IS NOT NULL
)
SELECT d.transaction_id, d.player_id, d.transaction_date, d.amount,
       CAST(sum(w.amount) AS DECIMAL(28,2)) AS window_total, count(*) AS window_deposits
FROM deposits d JOIN deposits w
  ON w.player_id = d.player_id AND w.transaction_date <= d.transaction_date
 AND w.transaction_date > d.transaction_date - INTERVAL 24 HOUR
GROUP BY ALL HAVING sum(w.amount) > 300

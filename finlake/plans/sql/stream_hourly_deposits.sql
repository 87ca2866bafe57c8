-- Deposit totals per one-hour window of transaction time over current transactions.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS deposits, count(DISTINCT player_id) AS depositors
FROM cur WHERE lower(trim(ty, E' \t\n\r')) = 'deposit'
GROUP BY 1, 2

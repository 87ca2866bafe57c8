-- Daily deposit figures for every day of 2024, zero on days without deposits.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), dep AS (
  SELECT CAST(ts AS DATE) AS day, player_id, amount FROM cur
  WHERE lower(trim(ty, E' \t\n\r')) = 'deposit'
), spine AS (
  SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT s.d AS transaction_date,
       CAST(coalesce(sum(dep.amount), 0) AS DECIMAL(28,2)) AS total_deposit_amount,
       count(dep.day) AS number_of_deposits,
       count(DISTINCT dep.player_id) AS unique_depositors
FROM spine s LEFT JOIN dep ON dep.day = s.d
GROUP BY s.d

-- Month-to-date deposits and distinct depositors for each day of 2024-04-01 .. 2024-04-30 (range join on a day spine).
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
  SELECT CAST(unnest(generate_series(DATE '2024-04-01', DATE '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS d
)
SELECT s.d AS transaction_date,
       CAST(sum(dep.amount) AS DECIMAL(38,2)) AS total_deposit_amount,
       count(DISTINCT dep.player_id) AS unique_customers
FROM spine s JOIN dep ON dep.day <= s.d AND dep.day >= date_trunc('month', s.d)
GROUP BY s.d

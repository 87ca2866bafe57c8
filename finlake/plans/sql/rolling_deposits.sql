-- Running deposit totals and distinct depositors from 2024-04-01 through each active day to 2024-04-30.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), dep AS (
  SELECT CAST(ts AS DATE) AS day, player_id, amount FROM cur
  WHERE lower(trim(ty, E' \t\n\r')) = 'deposit'
    AND CAST(ts AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-04-30'
), days AS (SELECT DISTINCT day FROM dep)
SELECT d.day AS transaction_date,
       CAST((SELECT sum(amount) FROM dep WHERE dep.day <= d.day) AS DECIMAL(38,2)) AS rolling_total_deposits,
       (SELECT count(DISTINCT player_id) FROM dep WHERE dep.day <= d.day) AS rolling_unique_depositors
FROM days d

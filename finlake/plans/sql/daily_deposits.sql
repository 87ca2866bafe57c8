-- Daily deposit figures for 2024-04-01 .. 2024-04-30 over current transactions.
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
), agg AS (
  SELECT day, sum(amount) AS s, count(amount) AS na, count(*) AS n, count(DISTINCT player_id) AS p,
         CAST(round(sum(amount) * 100) AS HUGEINT) AS cents
  FROM dep GROUP BY day
)
SELECT day AS transaction_date,
       CAST(s AS DECIMAL(28,2)) AS total_deposit_amount,
       n AS number_of_deposits,
       p AS unique_depositors,
       CASE WHEN na > 0 THEN CAST(sign(cents) * ((abs(cents) * 20000 + na) // (2 * na)) AS DECIMAL(38,0)) / 1000000 END
         ::DECIMAL(22,6) AS average_deposit_amount
FROM agg

-- Players with their first ever deposit on each day, and the running count of such players.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), firsts AS (
  SELECT player_id, min(CAST(ts AS DATE)) AS day FROM cur
  WHERE lower(trim(ty, E' \t\n\r')) = 'deposit' AND player_id IS NOT NULL
  GROUP BY player_id
), per_day AS (SELECT day, count(*) AS n FROM firsts GROUP BY day)
SELECT day AS transaction_date, n AS new_depositors,
       CAST(sum(n) OVER (ORDER BY day) AS BIGINT) AS cumulative_depositors
FROM per_day

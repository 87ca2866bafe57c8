-- Daily deposits, withdrawals and net inflow over current transactions.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), flows AS (
  SELECT CAST(ts AS DATE) AS day, lower(trim(ty, E' \t\n\r')) AS kind, amount FROM cur
  WHERE lower(trim(ty, E' \t\n\r')) IN ('deposit', 'withdrawal')
)
SELECT day AS transaction_date,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'deposit'), 0) AS DECIMAL(28,2)) AS deposits,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'withdrawal'), 0) AS DECIMAL(28,2)) AS withdrawals,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'deposit'), 0)
            - coalesce(sum(amount) FILTER (WHERE kind = 'withdrawal'), 0) AS DECIMAL(29,2)) AS net
FROM flows GROUP BY day

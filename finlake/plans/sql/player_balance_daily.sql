-- Per player and active day: movements, net movement and running balance over current transactions.
WITH cur AS (
  SELECT transaction_id, r.player_id, CAST(r.transaction_date AS DATE) AS day,
         lower(trim(r.transaction_type, E' \t\n\r')) AS kind, coalesce(r.transaction_amount_EUR, 0) AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), daily AS (
  SELECT player_id, day, count(*) AS movements,
         CAST(sum(CASE WHEN kind IN ('deposit', 'win', 'bonus') THEN amount ELSE -amount END) AS DECIMAL(30,2)) AS net_movement
  FROM cur
  WHERE player_id IS NOT NULL AND kind IN ('deposit', 'withdrawal', 'bet', 'win', 'bonus')
  GROUP BY player_id, day
)
SELECT player_id, day AS transaction_date, movements, net_movement,
       CAST(sum(net_movement) OVER (PARTITION BY player_id ORDER BY day) AS DECIMAL(38,2)) AS balance
FROM daily

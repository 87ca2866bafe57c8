-- Per-player totals by movement type and net position over current transactions.
WITH cur AS (
  SELECT transaction_id, r.player_id, lower(trim(r.transaction_type, E' \t\n\r')) AS kind,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
)
SELECT player_id,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'deposit'), 0) AS DECIMAL(28,2)) AS deposits,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'withdrawal'), 0) AS DECIMAL(28,2)) AS withdrawals,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'bet'), 0) AS DECIMAL(28,2)) AS bets,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'win'), 0) AS DECIMAL(28,2)) AS wins,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'bonus'), 0) AS DECIMAL(28,2)) AS bonuses,
       CAST(coalesce(sum(amount) FILTER (WHERE kind = 'deposit'), 0)
            - coalesce(sum(amount) FILTER (WHERE kind = 'withdrawal'), 0)
            - coalesce(sum(amount) FILTER (WHERE kind = 'bet'), 0)
            + coalesce(sum(amount) FILTER (WHERE kind = 'win'), 0)
            + coalesce(sum(amount) FILTER (WHERE kind = 'bonus'), 0) AS DECIMAL(30,2)) AS net,
       count(*) AS transactions
FROM cur
WHERE player_id IS NOT NULL AND kind IN ('deposit', 'withdrawal', 'bet', 'win', 'bonus')
GROUP BY player_id

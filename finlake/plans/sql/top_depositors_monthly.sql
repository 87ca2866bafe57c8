-- Each month's ten players with the largest deposit totals.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), per_player AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, player_id,
         CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS deposits
  FROM cur WHERE lower(trim(ty, E' \t\n\r')) = 'deposit' AND player_id IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total DESC NULLS LAST, player_id) AS INTEGER) AS rank
  FROM per_player
)
SELECT month, rank, player_id, total, deposits FROM ranked WHERE rank <= 10

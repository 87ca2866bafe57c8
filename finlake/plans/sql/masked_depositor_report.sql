-- Monthly deposits per pseudonymised player with the player's current country.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), per_player AS (
  SELECT CAST(date_trunc('month', ts) AS DATE) AS month, player_id,
         count(*) AS deposits, CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM cur WHERE lower(trim(ty, E' \t\n\r')) = 'deposit' AND player_id IS NOT NULL
  GROUP BY ALL
), countries AS (
  SELECT playerId, arg_max(struct_pack(country), updatedAt).country AS country FROM players GROUP BY playerId
)
SELECT p.month, sha256(CAST(p.player_id AS VARCHAR)) AS player_key, c.country, p.deposits, p.total
FROM per_player p LEFT JOIN countries c ON c.playerId = p.player_id

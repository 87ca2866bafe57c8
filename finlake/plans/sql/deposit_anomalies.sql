-- Deposits above their player's mean plus three population standard deviations (players with 5+ deposits).
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_type AS ty, r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), deps AS (
  SELECT transaction_id, player_id, amount FROM cur
  WHERE lower(trim(ty, E' \t\n\r')) = 'deposit' AND player_id IS NOT NULL AND amount IS NOT NULL
), stats AS (
  SELECT player_id, avg(CAST(amount AS DOUBLE)) AS player_mean, stddev_pop(CAST(amount AS DOUBLE)) AS player_std
  FROM deps GROUP BY player_id HAVING count(*) >= 5
)
SELECT d.transaction_id, d.player_id, d.amount, s.player_mean, s.player_std
FROM deps d JOIN stats s USING (player_id)
WHERE CAST(d.amount AS DOUBLE) > s.player_mean + 3 * s.player_std

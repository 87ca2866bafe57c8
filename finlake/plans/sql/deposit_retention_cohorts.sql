-- Depositor cohorts by first deposit month and their activity in each later month.
WITH cur AS (
  SELECT transaction_id, r.player_id, r.transaction_date AS ts, r.transaction_type AS ty,
         r.transaction_amount_EUR AS amount
  FROM (SELECT transaction_id,
               arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR), loaded_at) AS r
        FROM player_transactions GROUP BY transaction_id)
), active AS (
  SELECT DISTINCT player_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM cur
  WHERE lower(trim(ty, E' \t\n\r')) = 'deposit' AND player_id IS NOT NULL
), cohort AS (SELECT player_id, min(month) AS cohort_month FROM active GROUP BY player_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
spine AS (
  SELECT s.cohort_month, s.cohort_size,
         CAST(unnest(generate_series(s.cohort_month, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS activity_month
  FROM sizes s
)
SELECT sp.cohort_month, sp.activity_month,
       CAST(date_diff('month', sp.cohort_month, sp.activity_month) AS INTEGER) AS months_since,
       sp.cohort_size,
       count(a.player_id) AS active_players
FROM spine sp
LEFT JOIN cohort c ON c.cohort_month = sp.cohort_month
LEFT JOIN active a ON a.player_id = c.player_id AND a.month = sp.activity_month
GROUP BY ALL

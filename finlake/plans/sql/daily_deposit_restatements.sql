-- Each day's deposits as first reported against today's, split into late loads and corrections.
WITH rows AS (
  SELECT DISTINCT transaction_id, CAST(transaction_date AS DATE) AS day, transaction_amount_EUR AS amount, loaded_at,
         coalesce(lower(trim(transaction_type, E' \t\n\r\x0b\x0c')) = 'deposit', false) AS deposit
  FROM player_transactions
), days AS (
  SELECT DISTINCT day, CAST(day + INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closes FROM rows
), then_state AS (
  SELECT d.day, r.transaction_id, arg_max(struct_pack(day := r.day, deposit := r.deposit, amount := r.amount), r.loaded_at) AS v
  FROM days d JOIN rows r ON r.loaded_at < d.closes GROUP BY ALL
), now_state AS (
  SELECT transaction_id, min(loaded_at) AS first, arg_max(struct_pack(day, deposit, amount), loaded_at) AS v
  FROM rows GROUP BY transaction_id
), reported AS (
  SELECT day, coalesce(sum(v.amount), 0) AS reported FROM then_state WHERE v.day = day AND v.deposit GROUP BY day
), today AS (
  SELECT n.v.day AS day, coalesce(sum(n.v.amount), 0) AS current, coalesce(sum(n.v.amount) FILTER (WHERE n.first >= d.closes), 0) AS late
  FROM now_state n JOIN days d ON d.day = n.v.day WHERE n.v.deposit GROUP BY ALL
)
SELECT coalesce(r.day, t.day) AS transaction_date, CAST(coalesce(reported, 0) AS DECIMAL(28,2)) AS reported,
       CAST(coalesce(late, 0) AS DECIMAL(28,2)) AS late,
       CAST(coalesce(current, 0) - coalesce(reported, 0) - coalesce(late, 0) AS DECIMAL(28,2)) AS corrected,
       CAST(coalesce(current, 0) AS DECIMAL(28,2)) AS current
FROM reported r FULL JOIN today t ON t.day = r.day

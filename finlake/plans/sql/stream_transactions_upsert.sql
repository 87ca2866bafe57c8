-- The current-transactions table a streaming merge must reach: latest load per transaction id.
SELECT transaction_id, r.player_id, r.transaction_date, r.transaction_type, r.transaction_amount_EUR,
       r.loaded_at, versions
FROM (
  SELECT transaction_id,
         arg_max(struct_pack(player_id, transaction_date, transaction_type, transaction_amount_EUR, loaded_at), loaded_at) AS r,
         count(*) AS versions
  FROM player_transactions GROUP BY transaction_id
)

-- Player transactions with the player id replaced by the SHA-256 digest of its decimal text.
SELECT transaction_id, sha256(CAST(player_id AS VARCHAR)) AS player_id, transaction_date,
       transaction_type, transaction_amount_EUR, loaded_at
FROM player_transactions

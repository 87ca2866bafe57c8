-- The masked players export read back as text (empty text reads back as NULL), without updatedAt.
SELECT nullif(CAST(playerId AS VARCHAR), '') AS playerId, nullif(name, '') AS name, nullif(surname, '') AS surname,
       sha256(email) AS email, sha256(phone) AS phone, nullif(birthDate, '') AS birthDate, nullif(country, '') AS country
FROM players

-- Every distinct version of each player with its validity interval.
WITH v AS (SELECT DISTINCT ON (playerId, updatedAt) * FROM players)
SELECT playerId, name, surname, email, phone, birthDate, country,
       updatedAt AS valid_from,
       lead(updatedAt) OVER (PARTITION BY playerId ORDER BY updatedAt) AS valid_to,
       lead(updatedAt) OVER (PARTITION BY playerId ORDER BY updatedAt) IS NULL AS is_current
FROM v

-- Players with email and phone (the columns tagged PII) replaced by their SHA-256 digests.
SELECT playerId, name, surname, sha256(email) AS email, sha256(phone) AS phone, birthDate, country, updatedAt
FROM players

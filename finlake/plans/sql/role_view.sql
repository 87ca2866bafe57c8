-- Players as the masked role sees them: email and phone (tagged PII) replaced by SHA-256 digests.
SELECT playerId, name, surname, sha256(email) AS email, sha256(phone) AS phone, birthDate, country, updatedAt
FROM players

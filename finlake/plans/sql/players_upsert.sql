-- Current version of every player and its number of distinct versions.
SELECT playerId, r.name, r.surname, r.email, r.phone, r.birthDate, r.country, r.updatedAt, versions
FROM (
  SELECT playerId,
         arg_max(struct_pack(name, surname, email, phone, birthDate, country, updatedAt), updatedAt) AS r,
         count(DISTINCT updatedAt) AS versions
  FROM players GROUP BY playerId
)

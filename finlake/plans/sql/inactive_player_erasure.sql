-- Players, without personal data where neither updates nor transactions reach 2024-10-31.
WITH cur AS (
  SELECT arg_max(struct_pack(player_id, transaction_date), loaded_at) AS r FROM player_transactions GROUP BY transaction_id
), seen AS (
  SELECT playerId, updatedAt AS seen_at FROM players
  UNION ALL SELECT r.player_id, r.transaction_date AT TIME ZONE 'UTC' FROM cur
), gone AS (
  SELECT playerId FROM seen GROUP BY playerId HAVING max(seen_at) < TIMESTAMPTZ '2024-10-31 00:00:00+00'
), tagged AS (
  SELECT list_transform(list_filter(fields, lambda f: coalesce(list_contains(f.tags, 'PII'), false)), lambda f: f.name) AS names
  FROM data_catalog WHERE dataset_name = 'players'
)
SELECT p.playerId,
       CASE WHEN g.playerId IS NULL OR NOT list_contains(t.names, 'name') THEN name END AS name,
       CASE WHEN g.playerId IS NULL OR NOT list_contains(t.names, 'surname') THEN surname END AS surname,
       CASE WHEN g.playerId IS NULL OR NOT list_contains(t.names, 'email') THEN email END AS email,
       CASE WHEN g.playerId IS NULL OR NOT list_contains(t.names, 'phone') THEN phone END AS phone,
       CASE WHEN g.playerId IS NULL OR NOT list_contains(t.names, 'birthDate') THEN birthDate END AS birthDate,
       CASE WHEN g.playerId IS NULL OR NOT list_contains(t.names, 'country') THEN country END AS country, updatedAt
FROM players p CROSS JOIN tagged t LEFT JOIN gone g ON g.playerId = p.playerId

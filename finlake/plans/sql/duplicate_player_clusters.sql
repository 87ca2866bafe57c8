-- Current players linked through a shared contact key, transitively; clusters of two or more.
WITH RECURSIVE cur AS (
  SELECT playerId, arg_max(struct_pack(email, phone), updatedAt) AS r FROM players GROUP BY playerId
), contact AS (
  SELECT playerId, 'email:' || lower(trim(r.email, E' \t\n\r\x0B\x0C')) AS k FROM cur
  WHERE r.email IS NOT NULL AND lower(trim(r.email, E' \t\n\r\x0B\x0C')) NOT IN ('', 'na')
  UNION
  SELECT playerId, 'phone:' || r.phone FROM cur
  WHERE r.phone IS NOT NULL AND length(regexp_replace(r.phone, '[^0-9]', '', 'g')) >= 7
), star AS (
  SELECT c.playerId AS a, m.root AS b
  FROM contact c JOIN (SELECT k, min(playerId) AS root FROM contact GROUP BY k) m USING (k)
), edges AS (
  SELECT a, b FROM star UNION SELECT b, a FROM star
), walk(node, reach) AS (
  SELECT a, a FROM edges
  UNION
  SELECT w.node, e.b FROM walk w JOIN edges e ON e.a = w.reach
), clusters AS (
  SELECT node AS playerId, min(reach) AS cluster_id FROM walk GROUP BY node
)
SELECT playerId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters QUALIFY count(*) OVER (PARTITION BY cluster_id) >= 2

-- Nodes found in a network only before or only after the exported edges are added.
WITH graph AS (
  SELECT 'left' AS state, src, dst, weight FROM relationships
  UNION ALL SELECT 'entered', src, dst, weight FROM relationships
  UNION ALL SELECT 'entered', CAST(src AS BIGINT), CAST(dst AS BIGINT), CAST(weight AS DOUBLE) FROM edge_dump
), vertices AS (
  SELECT 'repo' AS kind, id, repo_name AS name, influence FROM repos
  UNION ALL SELECT 'developer', id, actor_login, NULL FROM actors
), top AS (
  SELECT v.kind, g.state, n.repo_name AS center, n.influence AS self_inf, v.name,
         CASE v.kind WHEN 'repo' THEN v.influence ELSE g.weight END AS value,
         row_number() OVER (PARTITION BY v.kind, g.state, n.repo_name ORDER BY g.weight DESC NULLS LAST, v.name, v.id, n.id) AS rk
  FROM graph g JOIN repos n ON n.id = g.dst JOIN vertices v ON v.id = g.src
  QUALIFY rk <= 30
), nodes AS (
  SELECT kind, state, center, center AS name, self_inf AS value FROM top WHERE kind = 'repo' AND rk = 1
  UNION ALL
  SELECT kind, state, center, name, arg_min(struct_pack(v := value), rk).v FROM top
  WHERE kind = 'developer' OR name <> center GROUP BY kind, state, center, name
)
SELECT kind, center, name, state AS change, value FROM nodes
QUALIFY count(*) OVER (PARTITION BY kind, center, name) = 1

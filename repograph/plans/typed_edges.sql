-- Every edge whose two ends are known vertices, labelled by kind and projected to names.
WITH v AS (
  SELECT id, 'repo' AS label, repo_name AS name FROM repos
  UNION ALL
  SELECT id, 'actor', actor_login FROM actors
)
SELECT s.label || '_' || t.label AS kind, s.name AS source, t.name AS target, e.weight
FROM relationships e JOIN v s ON s.id = e.src JOIN v t ON t.id = e.dst

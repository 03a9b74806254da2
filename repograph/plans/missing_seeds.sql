-- Requested seeds that have no network, with the no-data error.
WITH s AS (
  SELECT DISTINCT kind, owner || '/' || repo AS center FROM network_requests WHERE kind IN ('repo', 'developer')
), have AS (
  SELECT DISTINCT 'repo' AS kind, n.repo_name AS center
  FROM repos n JOIN relationships e ON e.dst = n.id JOIN repos r ON r.id = e.src
  UNION
  SELECT DISTINCT 'developer', n.repo_name
  FROM repos n JOIN relationships e ON e.dst = n.id JOIN actors a ON a.id = e.src
)
SELECT s.kind, s.center, 'No valid data' AS error FROM s
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.kind = s.kind AND h.center = s.center)

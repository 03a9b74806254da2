-- Each requested seed name with the repository vertices that bear it exactly.
WITH s AS (
  SELECT DISTINCT owner || '/' || repo AS center FROM network_requests WHERE kind IN ('repo', 'developer')
)
SELECT s.center, r.id FROM s LEFT JOIN repos r ON r.repo_name = s.center

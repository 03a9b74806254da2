-- Each logged request, once, marked as served from the cache, computed, status or no data.
WITH x AS (
  SELECT DISTINCT request_id, kind, CASE WHEN kind <> 'status' THEN owner || '/' || repo END AS center, received_at
  FROM network_requests
), have AS (
  SELECT DISTINCT 'repo' AS kind, n.repo_name AS center
  FROM repos n JOIN relationships e ON e.dst = n.id JOIN repos r ON r.id = e.src
  UNION
  SELECT DISTINCT 'developer', n.repo_name
  FROM repos n JOIN relationships e ON e.dst = n.id JOIN actors a ON a.id = e.src
), ordered AS (
  SELECT x.*, row_number() OVER (PARTITION BY kind, center ORDER BY received_at, request_id) AS n FROM x
)
SELECT request_id, kind, center,
       CASE WHEN kind = 'status' THEN 'status'
            WHEN NOT EXISTS (SELECT 1 FROM have h WHERE h.kind = o.kind AND h.center = o.center) THEN 'no_data'
            WHEN n = 1 THEN 'miss' ELSE 'hit' END AS outcome
FROM ordered o

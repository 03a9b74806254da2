-- Requests of a repository at most 30 minutes apart, each request once.
WITH requests AS (
    SELECT DISTINCT request_id, owner || '/' || repo AS center, requested_at FROM network_requests
    WHERE kind IN ('repo', 'developer') AND owner IS NOT NULL AND repo IS NOT NULL
), starts AS (
    SELECT *, coalesce(requested_at - lag(requested_at) OVER own > INTERVAL 30 MINUTE, true) AS starts
    FROM requests WINDOW own AS (PARTITION BY center ORDER BY requested_at, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY center ORDER BY requested_at, request_id) AS burst FROM starts
)
SELECT center, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests
FROM numbered GROUP BY center, burst

-- Distinct requested network seeds per kind, with request counts and first request time.
SELECT kind, owner || '/' || repo AS center, count(DISTINCT request_id) AS requests,
       min(requested_at) AS first_requested_at
FROM network_requests
WHERE kind IN ('repo', 'developer')
GROUP BY 1, 2

-- Requests per kind per hour of request time, each request counted once however often it was logged.
SELECT date_trunc('hour', requested_at) AS window_start, kind, count(DISTINCT request_id) AS requests
FROM network_requests
GROUP BY 1, 2

-- Repository names that differ from an unknown requested name by at most one character.
WITH missed AS (
  SELECT owner || '/' || repo AS center, count(DISTINCT request_id) AS requests
  FROM network_requests
  WHERE kind IN ('repo', 'developer') AND owner IS NOT NULL AND repo IS NOT NULL
  GROUP BY 1 HAVING center NOT IN (SELECT repo_name FROM repos)
), a AS (
  SELECT center, requests, lower(trim(center, ' ')) AS form FROM missed
), b AS (
  SELECT DISTINCT repo_name AS suggestion, lower(trim(repo_name, ' ')) AS form FROM repos
), cut_a AS (
  SELECT *, substr(form, 1, i - 1) || substr(form, i + 1) AS rest FROM (SELECT *, unnest(range(1, length(form) + 1)) AS i FROM a)
), cut_b AS (
  SELECT *, substr(form, 1, i - 1) || substr(form, i + 1) AS rest FROM (SELECT *, unnest(range(1, length(form) + 1)) AS i FROM b)
), pairs AS (
  SELECT center, suggestion, 0 AS distance, requests FROM a JOIN b USING (form)
  UNION ALL SELECT center, suggestion, 1, requests FROM cut_a x JOIN cut_b y ON x.i = y.i AND x.rest = y.rest
  UNION ALL SELECT center, suggestion, 1, requests FROM cut_a x JOIN b ON x.rest = b.form
  UNION ALL SELECT center, suggestion, 1, requests FROM a JOIN cut_b y ON a.form = y.rest
)
SELECT center, suggestion, CAST(min(distance) AS INTEGER) AS distance, requests FROM pairs GROUP BY center, suggestion, requests

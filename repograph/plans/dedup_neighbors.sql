-- Distinct neighbour names among each repository's top 30 rows, each with its first row.
WITH top AS (
  SELECT * FROM (
    SELECT n.repo_name AS center, r.repo_name AS name, r.influence AS inf, e.weight AS w,
           CAST(row_number() OVER (PARTITION BY n.repo_name
                                   ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS INTEGER) AS rk
    FROM repos n
    JOIN relationships e ON e.dst = n.id
    JOIN repos r ON r.id = e.src
  ) ranked WHERE rk <= 30
), spans AS (
  SELECT center, name, min(rk) AS first_rk, max(rk) AS last_rk FROM top GROUP BY center, name
)
SELECT s.center, s.name, s.first_rk, s.last_rk, t.inf AS value, t.w
FROM spans s JOIN top t ON t.center = s.center AND t.rk = s.first_rk

-- Induced repository edges kept by the legacy name-length guard.
WITH top AS (
  SELECT * FROM (
    SELECT n.repo_name AS center, n.influence AS self_inf, r.repo_name AS name, r.influence AS inf,
           e.weight AS w,
           CAST(row_number() OVER (PARTITION BY n.repo_name
                                   ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS INTEGER) AS rk
    FROM repos n
    JOIN relationships e ON e.dst = n.id
    JOIN repos r ON r.id = e.src
  ) ranked WHERE rk <= 30
), members AS (
  SELECT center, name, max(rk) AS last_rk FROM top GROUP BY center, name
), named AS (
  SELECT s.repo_name AS source, t.repo_name AS target, e.weight
  FROM relationships e JOIN repos s ON s.id = e.src JOIN repos t ON t.id = e.dst
), induced AS (
  SELECT a.center, x.source, x.target, x.weight, a.rk AS source_rk
  FROM top a
  JOIN named x ON x.source = a.name
  JOIN members b ON b.center = a.center AND b.name = x.target AND a.rk < b.last_rk
)
SELECT * FROM induced WHERE source_rk <= length(source) + 1

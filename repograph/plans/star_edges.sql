-- Centre->neighbour edges of each repository network.
WITH top AS (
  SELECT * FROM (
    SELECT n.repo_name AS center, r.repo_name AS name, e.weight AS w,
           CAST(row_number() OVER (PARTITION BY n.repo_name
                                   ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS INTEGER) AS rk
    FROM repos n
    JOIN relationships e ON e.dst = n.id
    JOIN repos r ON r.id = e.src
  ) ranked WHERE rk <= 30
), firsts AS (
  SELECT center, name, min(rk) AS rk FROM top GROUP BY center, name
)
SELECT f.center, f.center AS source, f.name AS target, t.w AS weight, f.rk
FROM firsts f JOIN top t ON t.center = f.center AND t.rk = f.rk
WHERE f.name <> f.center

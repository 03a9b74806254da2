-- Nodes of each repository network: the centre at position 0, then each other name by first rank.
WITH top AS (
  SELECT * FROM (
    SELECT n.repo_name AS center, n.influence AS self_inf, r.repo_name AS name, r.influence AS inf,
           CAST(row_number() OVER (PARTITION BY n.repo_name
                                   ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS INTEGER) AS rk
    FROM repos n
    JOIN relationships e ON e.dst = n.id
    JOIN repos r ON r.id = e.src
  ) ranked WHERE rk <= 30
), firsts AS (
  SELECT center, name, min(rk) AS rk FROM top GROUP BY center, name
)
SELECT center, 0 AS position, center AS name, self_inf AS value FROM top WHERE rk = 1
UNION ALL
SELECT f.center, CAST(row_number() OVER (PARTITION BY f.center ORDER BY f.rk) AS INTEGER) AS position,
       f.name, t.inf AS value
FROM firsts f JOIN top t ON t.center = f.center AND t.rk = f.rk
WHERE f.name <> f.center

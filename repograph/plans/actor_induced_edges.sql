-- Developer->developer edges among each repository's top 30 developers, down the ranking.
WITH top AS (
  SELECT * FROM (
    SELECT n.repo_name AS center, a.actor_login AS name, e.weight AS w,
           CAST(row_number() OVER (PARTITION BY n.repo_name
                                   ORDER BY e.weight DESC NULLS LAST, a.actor_login, a.id, n.id) AS INTEGER) AS rk
    FROM repos n
    JOIN relationships e ON e.dst = n.id
    JOIN actors a ON a.id = e.src
  ) ranked WHERE rk <= 30
), members AS (
  SELECT center, name, max(rk) AS last_rk FROM top GROUP BY center, name
), named AS (
  SELECT s.actor_login AS source, t.actor_login AS target, e.weight
  FROM relationships e JOIN actors s ON s.id = e.src JOIN actors t ON t.id = e.dst
), induced AS (
  SELECT a.center, x.source, x.target, x.weight, a.rk AS source_rk
  FROM top a
  JOIN named x ON x.source = a.name
  JOIN members b ON b.center = a.center AND b.name = x.target AND a.rk < b.last_rk
), firsts AS (
  SELECT center, name, min(rk) AS rk FROM top GROUP BY center, name
), nodes AS (
  SELECT f.center, CAST(row_number() OVER (PARTITION BY f.center ORDER BY f.rk) AS INTEGER) AS position,
         f.name, t.w AS value
  FROM firsts f JOIN top t ON t.center = f.center AND t.rk = f.rk
)
SELECT center, source, target, weight, source_rk FROM induced

-- Size of the top-30 repository network of every repository name.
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
), firsts AS (
  SELECT center, name, min(rk) AS rk FROM top GROUP BY center, name
), star AS (
  SELECT f.center, f.center AS source, f.name AS target, t.w AS weight, f.rk
  FROM firsts f JOIN top t ON t.center = f.center AND t.rk = f.rk
  WHERE f.name <> f.center
), nodes AS (
  SELECT center, 0 AS position, center AS name, self_inf AS value FROM top WHERE rk = 1
  UNION ALL
  SELECT f.center, row_number() OVER (PARTITION BY f.center ORDER BY f.rk) AS position, f.name, t.inf
  FROM firsts f JOIN top t ON t.center = f.center AND t.rk = f.rk
  WHERE f.name <> f.center
), legacy AS (
  SELECT * FROM induced WHERE source_rk <= length(source) + 1
)
SELECT c.center,
       (SELECT count(*) FROM nodes x WHERE x.center = c.center) AS nodes,
       (SELECT count(*) FROM star x WHERE x.center = c.center) AS star_edges,
       (SELECT count(*) FROM induced x WHERE x.center = c.center) AS induced_edges,
       (SELECT count(*) FROM legacy x WHERE x.center = c.center) AS legacy_induced_edges
FROM (SELECT DISTINCT center FROM top) c

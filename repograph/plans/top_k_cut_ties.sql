-- Seeds whose top-30 cut falls inside a group of equal weights, for repo and developer neighbours.
WITH rows AS (
  SELECT 'repo' AS kind, n.repo_name AS center, e.weight AS w,
         row_number() OVER (PARTITION BY n.repo_name
                            ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS rk
  FROM repos n JOIN relationships e ON e.dst = n.id JOIN repos r ON r.id = e.src
  UNION ALL
  SELECT 'developer', n.repo_name, e.weight,
         row_number() OVER (PARTITION BY n.repo_name
                            ORDER BY e.weight DESC NULLS LAST, a.actor_login, a.id, n.id)
  FROM repos n JOIN relationships e ON e.dst = n.id JOIN actors a ON a.id = e.src
), cut AS (
  SELECT a.kind, a.center, a.w FROM rows a JOIN rows b
    ON a.kind = b.kind AND a.center = b.center AND a.rk = 30 AND b.rk = 31 AND a.w = b.w
)
SELECT c.kind, c.center, c.w, count(*) AS tied_rows, count(*) FILTER (WHERE r.rk <= 30) AS inside
FROM cut c JOIN rows r ON r.kind = c.kind AND r.center = c.center AND r.w = c.w
GROUP BY c.kind, c.center, c.w

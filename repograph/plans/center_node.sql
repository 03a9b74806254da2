-- The centre node of each repository network, valued by the influence on its rank-1 row.
WITH top AS (
  SELECT n.repo_name AS center, n.influence AS self_inf,
         row_number() OVER (PARTITION BY n.repo_name
                            ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS rk
  FROM repos n
  JOIN relationships e ON e.dst = n.id
  JOIN repos r ON r.id = e.src
)
SELECT center, self_inf AS value FROM top WHERE rk = 1

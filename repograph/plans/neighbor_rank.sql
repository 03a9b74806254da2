-- Every incoming repo row of every repository name, numbered by falling weight.
SELECT n.repo_name AS center,
       CAST(row_number() OVER (PARTITION BY n.repo_name
                               ORDER BY e.weight DESC NULLS LAST, r.repo_name, r.id, n.id) AS INTEGER) AS rk,
       r.repo_name AS name, r.id AS neighbor_id, n.id AS center_id,
       n.influence AS self_inf, r.influence AS inf, e.weight AS w
FROM repos n
JOIN relationships e ON e.dst = n.id
JOIN repos r ON r.id = e.src

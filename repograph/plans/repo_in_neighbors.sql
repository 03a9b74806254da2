-- Every repo->repo edge into every repository name, with the influence of both ends.
SELECT n.repo_name AS center, n.id AS center_id, r.repo_name AS name, r.id AS neighbor_id,
       n.influence AS self_inf, r.influence AS inf, e.weight AS w
FROM repos n
JOIN relationships e ON e.dst = n.id
JOIN repos r ON r.id = e.src

-- Every developer->repo edge into every repository name, with the developer's login.
SELECT n.repo_name AS center, n.id AS center_id, a.actor_login AS name, a.id AS neighbor_id, e.weight AS w
FROM repos n
JOIN relationships e ON e.dst = n.id
JOIN actors a ON a.id = e.src

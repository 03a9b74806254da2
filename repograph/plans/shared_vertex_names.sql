-- Names and logins held by more than one vertex of their label.
SELECT label, name, count(*) AS vertices, min(id) AS min_id, max(id) AS max_id FROM (
  SELECT 'repo' AS label, repo_name AS name, id FROM repos
  UNION ALL
  SELECT 'actor', actor_login, id FROM actors
) v
GROUP BY label, name HAVING count(*) > 1

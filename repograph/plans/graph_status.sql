-- Graph counts and the size of every stored network as one record.
WITH seeds AS (
  SELECT DISTINCT kind, owner || '/' || repo AS center FROM network_requests WHERE kind IN ('repo', 'developer')
), rn AS (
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
  ), ordered AS (
    SELECT center, 0 AS g, rk AS r, source, target, weight FROM star
    UNION ALL
    SELECT center, 1, source_rk, source, target, weight FROM induced
  )
  SELECT n.center, n.nodes, coalesce(e.edges, []::STRUCT(source VARCHAR, target VARCHAR, weight DOUBLE)[]) AS edges
  FROM (SELECT center, list({'name': name, 'value': value} ORDER BY position) AS nodes FROM nodes GROUP BY center) n
  LEFT JOIN (
    SELECT center, list({'source': source, 'target': target, 'weight': weight} ORDER BY g, r, target, weight) AS edges
    FROM ordered GROUP BY center
  ) e ON e.center = n.center
), dn AS (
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
  SELECT n.center, n.nodes, coalesce(e.edges, []::STRUCT(source VARCHAR, target VARCHAR, weight DOUBLE)[]) AS edges
  FROM (SELECT center, list({'name': name, 'value': value} ORDER BY position) AS nodes FROM nodes GROUP BY center) n
  LEFT JOIN (
    SELECT center, list({'source': source, 'target': target, 'weight': weight} ORDER BY source_rk, target, weight) AS edges
    FROM induced GROUP BY center
  ) e ON e.center = n.center
), store AS (
  SELECT 'RepoService_RepoNetwork_' || rn.center AS key, 'repo' AS kind, rn.center, rn.nodes, rn.edges
  FROM rn JOIN seeds s ON s.kind = 'repo' AND s.center = rn.center
  UNION ALL
  SELECT 'RepoService_DeveloperNetwork_' || dn.center, 'developer', dn.center, dn.nodes, dn.edges
  FROM dn JOIN seeds s ON s.kind = 'developer' AND s.center = dn.center
)
SELECT (SELECT count(*) FROM repos) AS repo, (SELECT count(*) FROM actors) AS actor,
       (SELECT count(*) FROM relationships) AS relationship,
       (SELECT map_from_entries(coalesce(list({'k': key, 'v': {'nodes': CAST(len(nodes) AS BIGINT), 'edges': CAST(len(edges) AS BIGINT)}}), [])) FROM store) AS cache

-- Incoming edge counts and weight sums of every repository vertex, split by the label of the source.
WITH v AS (SELECT id, 'repo' AS label FROM repos UNION ALL SELECT id, 'actor' FROM actors),
inc AS (
  SELECT e.dst AS id,
         count(*) FILTER (WHERE v.label = 'repo') AS repo_in_edges,
         sum(CASE WHEN v.label = 'repo' THEN e.weight ELSE 0.0 END) AS repo_in_weight,
         count(*) FILTER (WHERE v.label = 'actor') AS actor_in_edges,
         sum(CASE WHEN v.label = 'actor' THEN e.weight ELSE 0.0 END) AS actor_in_weight,
         count(*) FILTER (WHERE v.label IS NULL) AS other_in_edges
  FROM relationships e LEFT JOIN v ON v.id = e.src
  GROUP BY e.dst
)
SELECT r.id, r.repo_name,
       coalesce(i.repo_in_edges, 0) AS repo_in_edges, coalesce(i.repo_in_weight, 0.0) AS repo_in_weight,
       coalesce(i.actor_in_edges, 0) AS actor_in_edges, coalesce(i.actor_in_weight, 0.0) AS actor_in_weight,
       coalesce(i.other_in_edges, 0) AS other_in_edges
FROM repos r LEFT JOIN inc i ON i.id = r.id

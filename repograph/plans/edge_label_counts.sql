-- Edges and weight per pair of end labels; an end in no vertex table is labelled none.
WITH v AS (SELECT id, 'repo' AS label FROM repos UNION ALL SELECT id, 'actor' FROM actors)
SELECT coalesce(s.label, 'none') AS src_label, coalesce(t.label, 'none') AS dst_label,
       count(*) AS edges, sum(e.weight) AS weight_sum
FROM relationships e LEFT JOIN v s ON s.id = e.src LEFT JOIN v t ON t.id = e.dst
GROUP BY 1, 2

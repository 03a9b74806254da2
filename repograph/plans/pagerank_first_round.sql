-- Weighted PageRank of the exported edges after one round.
WITH RECURSIVE e AS MATERIALIZED (
  SELECT src, dst, weight, sum(weight) OVER (PARTITION BY src) AS out_weight
  FROM (SELECT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst, CAST(weight AS DOUBLE) AS weight FROM edge_dump)
), r(it, id, pagerank) AS (
  SELECT 0, id, 1.0::DOUBLE FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)
  UNION ALL
  SELECT r.it + 1, r.id, coalesce(0.15 + 0.85 * m.msg, r.pagerank)
  FROM r LEFT JOIN (
    SELECT e.dst, sum(s.pagerank * CASE WHEN e.out_weight = 0 THEN e.weight * 'inf'::DOUBLE ELSE e.weight / e.out_weight END) AS msg
    FROM e JOIN r s ON s.id = e.src GROUP BY e.dst
  ) m ON m.dst = r.id
  WHERE r.it < 1
)
SELECT id, pagerank FROM r WHERE it = 1

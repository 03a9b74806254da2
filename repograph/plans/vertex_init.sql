-- Initial ranking state of every vertex of the exported edges.
WITH e AS (SELECT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst, CAST(weight AS DOUBLE) AS weight FROM edge_dump),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
o AS (SELECT src AS id, sum(weight) AS out_weight FROM e GROUP BY src)
SELECT v.id, coalesce(o.out_weight, 0.0) AS out_weight, 1.0::DOUBLE AS pagerank FROM v LEFT JOIN o ON o.id = v.id

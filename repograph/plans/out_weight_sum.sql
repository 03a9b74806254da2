-- Weighted out-degree of every source of the exported edges.
SELECT CAST(src AS BIGINT) AS id, sum(CAST(weight AS DOUBLE)) AS out_weight FROM edge_dump GROUP BY 1

-- Distinct vertex ids at either end of any exported edge.
SELECT CAST(src AS BIGINT) AS id FROM edge_dump
UNION
SELECT CAST(dst AS BIGINT) FROM edge_dump

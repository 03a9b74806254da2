-- The graph's edges after all exports: of each pair the rows of its last export, or the old ones without any.
WITH latest AS (SELECT src, dst, max(batch) AS batch FROM edge_dump GROUP BY src, dst)
SELECT CAST(src AS BIGINT) AS src, CAST(dst AS BIGINT) AS dst, CAST(weight AS DOUBLE) AS weight
FROM edge_dump SEMI JOIN latest USING (src, dst, batch)
UNION ALL
SELECT src, dst, weight FROM relationships
WHERE (src, dst) NOT IN (SELECT (CAST(src AS BIGINT), CAST(dst AS BIGINT)) FROM latest)

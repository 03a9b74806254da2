-- Neighbours and triangles of every vertex, by comparing the neighbours of both ends of each pair.
WITH vertices AS (SELECT id FROM repos UNION ALL SELECT id FROM actors),
near AS (
    SELECT DISTINCT id, other FROM (SELECT src AS id, dst AS other FROM relationships UNION ALL SELECT dst, src FROM relationships)
    WHERE id <> other AND id IN (FROM vertices) AND other IN (FROM vertices)
), counted AS (SELECT id, count(*) AS neighbours FROM near GROUP BY id),
triangles AS (
    SELECT a.id, count(*) // 2 AS triangles FROM near a JOIN near b ON a.other = b.id JOIN near c ON c.id = a.id AND c.other = b.other
    GROUP BY a.id
)
SELECT id, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) * 2 / (neighbours * (neighbours - 1)) END AS clustering
FROM vertices LEFT JOIN counted USING (id) LEFT JOIN triangles USING (id)

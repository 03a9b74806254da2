-- Pairs of repositories that the same developer, bots aside, has edges to.
WITH work AS (
  SELECT DISTINCT e.src, e.dst
  FROM relationships e JOIN actors a ON a.id = e.src JOIN repos r ON r.id = e.dst
  WHERE lower(a.actor_login) NOT LIKE '%[bot]'
)
SELECT a.dst AS id_a, b.dst AS id_b, count(*) AS shared_developers
FROM work a JOIN work b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst

-- Row counts of the three graph tables.
SELECT 'repo' AS name, count(*) AS count FROM repos
UNION ALL SELECT 'actor', count(*) FROM actors
UNION ALL SELECT 'relationship', count(*) FROM relationships

-- Rows of each rewritten graph table, equal to the rows of its input.
SELECT 'repos' AS table_name, count(*) AS rows FROM repos
UNION ALL SELECT 'actors', count(*) FROM actors
UNION ALL SELECT 'relationships', count(*) FROM relationships

-- The three graph counts as one record.
SELECT (SELECT count(*) FROM repos) AS repo, (SELECT count(*) FROM actors) AS actor,
       (SELECT count(*) FROM relationships) AS relationship

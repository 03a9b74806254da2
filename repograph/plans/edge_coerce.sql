-- The exported edges read by position into typed edges; any null or unparsable value is an error.
SELECT CASE WHEN regexp_full_match(src, '[+-]?[0-9]+') THEN CAST(src AS BIGINT) ELSE error('bad src ' || coalesce(src, 'null')) END AS src,
       CASE WHEN regexp_full_match(dst, '[+-]?[0-9]+') THEN CAST(dst AS BIGINT) ELSE error('bad dst ' || coalesce(dst, 'null')) END AS dst,
       CASE WHEN regexp_full_match(weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(weight AS DOUBLE)
            ELSE error('bad weight ' || coalesce(weight, 'null')) END AS weight
FROM edge_dump

-- Every staged text with what it converts to.
SELECT text,
       CASE WHEN regexp_full_match(text, '-?[0-9]{1,18}') THEN try_cast(text AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS as_float,
       CASE WHEN regexp_full_match(text, '[0-9]{1,10}') THEN make_timestamp(try_cast(text AS BIGINT) * 1000000)
            WHEN length(text) = 19 AND CAST(try_cast(text AS TIMESTAMP) AS VARCHAR) = text
            THEN try_cast(text AS TIMESTAMP) END AS as_timestamp
FROM (SELECT DISTINCT unnest([url, num_reviews, score, first_date, last_date]) AS text FROM staged_stats)

WITH parts AS (
    SELECT *, trim(url, ' ') AS trimmed,
           rtrim(regexp_extract(trimmed, '://([^?#]*)', 1), '/') AS address, split_part(address, '/', 1) AS host
    FROM scored_reviews
    WHERE url IS NOT NULL
)
SELECT CASE WHEN regexp_matches(trimmed, '^[Hh][Tt][Tt][Pp][Ss]?://')
            THEN translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 || substr(address, length(host) + 1)
            ELSE trimmed END AS canonical_url,
       CAST(publish_time AS DATE) AS publish_day, count(DISTINCT url) AS spellings, count(*) AS num_reviews,
       avg(score) AS score, min(processed) AS first_date, max(processed) AS last_date
FROM parts
GROUP BY ALL

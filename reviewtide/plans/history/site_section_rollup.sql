WITH located AS (
    SELECT *, regexp_matches(url, '^[Hh][Tt][Tt][Pp][Ss]?://') AS is_web,
           if(is_web, translate(regexp_extract(url, '://([^/?#]*)', 1),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), NULL) AS host,
           if(is_web, regexp_extract(url, '^\w+://[^/?#]*/([^/?#]*)', 1), NULL) AS section
    FROM usable_stats
)
SELECT CASE grouping(host, section) WHEN 0 THEN 'section' WHEN 1 THEN 'host' ELSE 'total' END AS rollup_level,
       host, section, count(DISTINCT url) AS urls, CAST(sum(num_reviews) AS BIGINT) AS num_reviews,
       sum(positives) / sum(num_reviews) AS score
FROM located
GROUP BY ROLLUP (host, section)
HAVING count(*) > 0

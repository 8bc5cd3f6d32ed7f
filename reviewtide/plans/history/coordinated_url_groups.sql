WITH RECURSIVE hits AS (
    SELECT url, date_trunc('minute', first_date) AS minute
    FROM usable_stats
    GROUP BY ALL
    HAVING sum(num_reviews) >= 10 AND 4 * sum(positives) <= sum(num_reviews)
), pairs AS (
    SELECT a.url, b.url AS other FROM hits a JOIN hits b ON a.minute = b.minute AND a.url <> b.url
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT url, other FROM pairs
    UNION
    SELECT r.url, p.other FROM reached r JOIN pairs p ON p.url = r.other
)
SELECT *
FROM (SELECT url, min(other) AS group_url, count(*) AS group_size FROM reached GROUP BY url)
JOIN (SELECT url, count(*) AS links FROM pairs GROUP BY url) USING (url)
JOIN (SELECT url, count(*) AS hit_minutes FROM hits GROUP BY url) USING (url)

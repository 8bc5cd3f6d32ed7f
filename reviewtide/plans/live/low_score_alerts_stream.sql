WITH low AS (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY url ORDER BY window_start)) AS run
    FROM minute_stats
    WHERE url IS NOT NULL AND num_reviews >= 3 AND score <= 0.25
)
SELECT url, min(window_start) AS alert_start, max(window_start) + INTERVAL 1 MINUTE AS alert_end,
       CAST(count(*) AS INTEGER) AS low_minutes, CAST(sum(num_reviews) AS BIGINT) AS num_reviews,
       sum(round(score * num_reviews)) / sum(num_reviews) AS score
FROM low
GROUP BY url, run
HAVING count(*) >= 3

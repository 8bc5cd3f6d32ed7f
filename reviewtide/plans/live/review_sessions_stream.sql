WITH marked AS (
    SELECT *, publish_time > lag(publish_time) OVER (PARTITION BY url ORDER BY publish_time) + INTERVAL 300 SECOND
              AS after_pause
    FROM scored_reviews
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY url ORDER BY publish_time) AS session FROM marked
)
SELECT url, min(publish_time) AS session_start, max(publish_time) AS session_end,
       count(*) AS num_reviews, avg(score) AS score
FROM numbered
GROUP BY url, session

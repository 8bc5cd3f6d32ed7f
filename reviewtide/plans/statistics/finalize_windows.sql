WITH watermarks AS (
    SELECT CAST(arrival_time AS DATE) AS batch,
           max(max(publish_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM scored_reviews
    GROUP BY batch
)
SELECT date_trunc('minute', publish_time) AS window_start, url, count(*) AS num_reviews, avg(score) AS score,
       min(processed) AS first_date, max(processed) AS last_date
FROM scored_reviews JOIN watermarks ON batch = CAST(arrival_time AS DATE)
WHERE watermark IS NULL OR date_trunc('minute', publish_time) + INTERVAL 1 MINUTE > watermark
GROUP BY ALL

SELECT date_trunc('minute', publish_time) AS window_start, url, count(*) AS num_reviews, avg(score) AS score,
       min(processed) AS first_date, max(processed) AS last_date
FROM first_reviews
GROUP BY ALL

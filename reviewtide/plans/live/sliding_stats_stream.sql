SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, url, count(*) AS num_reviews,
       avg(score) AS score, min(processed) AS first_date, max(processed) AS last_date
FROM (SELECT *, date_trunc('minute', publish_time) - to_minutes(unnest(range(5))) AS window_start FROM scored_reviews)
GROUP BY window_start, url

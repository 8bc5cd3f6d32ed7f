SELECT window_seconds, time_bucket(to_seconds(window_seconds), publish_time) AS window_start, url,
       count(*) AS num_reviews, avg(score) AS score, min(processed) AS first_date, max(processed) AS last_date
FROM (SELECT *, unnest([60, 3600, 86400]) AS window_seconds FROM scored_reviews)
GROUP BY ALL

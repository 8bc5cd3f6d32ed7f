SELECT date_trunc('hour', publish_time) AS window_start, url, count(*) AS num_reviews, avg(score) AS score,
       min(processed) AS first_date, max(processed) AS last_date,
       CAST(count(DISTINCT CAST(arrival_time AS DATE)) AS INTEGER) AS revisions
FROM scored_reviews
GROUP BY ALL

SELECT time_bucket(INTERVAL 15 MINUTE, created) AS window_start, topic, count(*) AS num_reviews,
       count(*) FILTER (review = 'negative') / count(*) AS score,
       min(created) AS first_date, max(created) AS last_date
FROM (SELECT *, date_trunc('second', make_timestamp(epoch_us(created_at))) AS created FROM review_outbox)
GROUP BY ALL

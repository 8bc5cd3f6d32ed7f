SELECT date_trunc('minute', created) AS window_start, url, count(*) AS num_reviews,
       count(*) FILTER (review = 'positive') / count(*) AS score,
       min(created) AS first_date, max(created) AS last_date
FROM (SELECT *, date_trunc('second', make_timestamp(epoch_us(created_at))) AS created FROM review_outbox)
GROUP BY ALL

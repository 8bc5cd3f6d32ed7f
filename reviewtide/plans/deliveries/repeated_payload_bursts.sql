SELECT topic, date_trunc('minute', publish_time) AS window_start, payload,
       count(DISTINCT message_id) AS messages, count(*) AS deliveries,
       min(publish_time) AS first_publish_time, max(publish_time) AS last_publish_time
FROM deliveries
GROUP BY ALL
HAVING messages >= 5

WITH checks AS (
    SELECT subscription_name,
           unnest((SELECT list(DISTINCT date_trunc('hour', publish_time) + INTERVAL 1 HOUR) FROM deliveries)) AS as_of
    FROM subscriptions
), owed AS (
    SELECT subscription_name, published, coalesce(acked, TIMESTAMP 'infinity') AS acked
    FROM (SELECT topic, message_id, min(publish_time) AS published FROM deliveries GROUP BY ALL)
    JOIN subscriptions USING (topic)
    LEFT JOIN (
        SELECT subscription_name, message_id, make_timestamp(epoch_us(min(ack_time))) AS acked
        FROM subscription_acks
        GROUP BY ALL
    ) USING (subscription_name, message_id)
    WHERE epoch_us(published) >= epoch_us(created_at)
)
SELECT c.subscription_name, as_of, count(published) AS backlog, min(published) AS oldest_publish_time
FROM checks c
LEFT JOIN owed o ON o.subscription_name = c.subscription_name AND published < as_of AND acked >= as_of
GROUP BY ALL

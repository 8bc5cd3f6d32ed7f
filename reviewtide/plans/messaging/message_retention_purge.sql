SELECT *, (
    SELECT count(*) FROM subscriptions s
    WHERE s.topic = d.topic AND epoch_us(s.created_at) <= epoch_us(d.publish_time) AND NOT EXISTS (
        SELECT * FROM subscription_acks a
        WHERE a.subscription_name = s.subscription_name AND a.message_id = d.message_id)
) AS waiting_consumers
FROM deliveries d
QUALIFY waiting_consumers > 0 OR publish_time >= max(publish_time) OVER () - INTERVAL 24 HOUR

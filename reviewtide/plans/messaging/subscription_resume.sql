SELECT subscription_name, message_id, topic, count(*) AS deliveries, min(publish_time) AS publish_time
FROM deliveries JOIN subscriptions USING (topic) ANTI JOIN subscription_acks USING (subscription_name, message_id)
WHERE epoch_us(publish_time) >= epoch_us(created_at)
GROUP BY ALL

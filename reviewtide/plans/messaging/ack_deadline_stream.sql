SELECT subscription_name, message_id, arrival_time, arrival_time + INTERVAL 10 SECOND AS deadline
FROM deliveries d JOIN subscriptions s USING (topic)
WHERE epoch_us(publish_time) >= epoch_us(created_at)
  AND NOT EXISTS (
      SELECT 1 FROM subscription_acks a
      WHERE a.subscription_name = s.subscription_name AND a.message_id = d.message_id
        AND epoch_us(ack_time) - epoch_us(arrival_time) BETWEEN 0 AND 10000000
  )

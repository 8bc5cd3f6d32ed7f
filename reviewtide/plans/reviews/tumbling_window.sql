SELECT topic, message_id, publish_time, date_trunc('minute', publish_time) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end
FROM deliveries

SELECT message_id, topic, payload, publish_time, arrival_time FROM deliveries

SELECT topic, message_id, publish_time, arrival_time, CAST(publish_time AS DATE) AS publish_day,
       octet_length(payload) AS payload_bytes, try(decode(payload)) AS payload_text
FROM deliveries

-- The deliveries with their times in UTC, whatever the session's zone.
SELECT topic, message_id, payload,
       make_timestamp(epoch_us(publish_time)) AS publish_time,
       make_timestamp(epoch_us(arrival_time)) AS arrival_time
FROM review_messages

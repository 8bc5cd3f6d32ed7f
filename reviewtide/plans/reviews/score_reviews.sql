SELECT topic, message_id, url, score, epoch_us(processed) // 1000000 AS processing_time, publish_time,
       date_trunc('minute', publish_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM scored_reviews

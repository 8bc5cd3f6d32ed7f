SELECT topic, message_id, epoch_us(date_trunc('second', arrival_time)) // 1000000 AS processing_time
FROM deliveries

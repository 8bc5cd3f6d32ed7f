SELECT topic, message_id, publish_time, arrival_time,
       date_trunc('minute', publish_time) + INTERVAL 1 MINUTE AS window_end,
       max(publish_time) OVER (PARTITION BY topic ORDER BY epoch_us(arrival_time)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_time,
       epoch_us(watermark_time) - epoch_us(window_end) AS late_micros
FROM deliveries
QUALIFY late_micros >= 0

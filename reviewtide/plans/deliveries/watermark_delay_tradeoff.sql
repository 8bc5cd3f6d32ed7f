WITH marked AS (
    SELECT date_trunc('minute', publish_time) + INTERVAL 1 MINUTE AS window_end,
           max(publish_time) OVER (ORDER BY epoch_us(arrival_time)
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM deliveries
)
SELECT delay_seconds, count(window_end) AS late_rows,
       count(window_end) / (SELECT greatest(count(*), 1) FROM marked) AS late_share,
       count(DISTINCT window_end) AS windows_hit
FROM (SELECT unnest([0, 10, 60, 300, 3600, 86400]) AS delay_seconds)
LEFT JOIN marked ON epoch_us(high_mark) - epoch_us(window_end) >= CAST(delay_seconds AS BIGINT) * 1000000
GROUP BY delay_seconds

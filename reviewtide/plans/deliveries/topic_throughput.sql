WITH rated AS (
    SELECT topic, arrival_time, octet_length(payload) AS size,
           count(*) OVER (PARTITION BY topic, date_trunc('second', arrival_time)) AS per_second,
           count(*) OVER (PARTITION BY topic, date_trunc('minute', arrival_time)) AS per_minute
    FROM deliveries
)
SELECT topic, date_trunc('hour', arrival_time) AS hour_start, count(*) AS deliveries,
       CAST(sum(size) AS BIGINT) AS total_bytes, max(size) AS max_bytes,
       max(per_second) AS peak_per_second, max(per_minute) AS peak_per_minute,
       CAST(count(DISTINCT minute(arrival_time)) AS INTEGER) AS active_minutes
FROM rated
GROUP BY ALL

SELECT topic, CAST(publish_time AS DATE) AS publish_day, count(*) AS deliveries,
       count(*) - count(score) AS invalid_rows, count(*) = count(score) AS loaded,
       if(count(*) = count(score), count(DISTINCT (url, date_trunc('minute', publish_time))), 0) AS rows_written,
       if(count(*) = count(score), count(*), 0) AS reviews_written
FROM deliveries LEFT JOIN valid_payloads USING (payload)
GROUP BY ALL

SELECT topic, date_trunc('hour', publish_time) AS hour_start, count(*) AS deliveries,
       count(*) - count(DISTINCT message_id) AS redeliveries,
       count(*) - count(score) AS invalid_rows, count(score) AS valid_rows, count(*) FILTER (score = 1) AS positives,
       count(DISTINCT (url, date_trunc('minute', publish_time))) FILTER (score IS NOT NULL) AS stats_rows,
       (count(*) - count(score)) / count(*) AS invalid_share
FROM deliveries LEFT JOIN valid_payloads USING (payload)
GROUP BY ALL

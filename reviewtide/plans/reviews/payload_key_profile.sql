WITH days AS (
    SELECT CAST(publish_time AS DATE) AS publish_day, count(*) AS objects
    FROM deliveries
    WHERE payload IN (SELECT payload FROM payload_members)
    GROUP BY ALL
)
SELECT publish_day, key AS key_name, kind AS json_type, count(*) AS deliveries,
       count(*) / any_value(objects) AS day_share, min(publish_time) AS first_publish_time
FROM deliveries JOIN payload_members USING (payload) JOIN days ON publish_day = CAST(publish_time AS DATE)
WHERE key IS NOT NULL
GROUP BY ALL

-- Each message's earliest delivery, if that one is valid.
SELECT *, date_trunc('second', arrival_time) AS processed
FROM (SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY topic, message_id ORDER BY arrival_time) = 1)
JOIN valid_payloads USING (payload)

SELECT outbox_id, 'reviews' AS topic, strlen(text) AS payload_bytes, text AS payload_text
FROM (SELECT outbox_id, CAST(json_object('url', url, 'review', review) AS VARCHAR) AS text FROM review_outbox)

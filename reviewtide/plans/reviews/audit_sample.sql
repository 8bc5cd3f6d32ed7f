SELECT url,
       CAST(row_number() OVER (PARTITION BY url ORDER BY sha256(topic || ':' || message_id), topic) AS INTEGER) AS draw,
       topic, message_id, score, greatest(count(*) OVER (PARTITION BY url) / 5, 1) AS weight
FROM first_reviews
QUALIFY draw <= 5

SELECT url, topic, message_id, publish_time, arrival_time, score
FROM scored_reviews ANTI JOIN stats_history USING (url)
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY arrival_time, topic, message_id) = 1

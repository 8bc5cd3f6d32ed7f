SELECT date_trunc('minute', publish_time) AS window_start, url, count(*) AS num_reviews,
       string_agg(epoch_us(processed) // 1000000 || ':' || CAST(score AS INTEGER), ',' ORDER BY processed, score)
           AS members
FROM scored_reviews
GROUP BY ALL

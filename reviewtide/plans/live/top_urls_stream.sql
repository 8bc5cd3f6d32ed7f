SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY num_reviews DESC, url) AS INTEGER) AS place,
       url, num_reviews, score, num_reviews / sum(num_reviews) OVER (PARTITION BY window_start) AS window_share
FROM hour_stats
WHERE url IS NOT NULL
QUALIFY place <= 10

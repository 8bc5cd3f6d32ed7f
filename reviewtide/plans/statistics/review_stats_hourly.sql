SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, url, num_reviews, score, first_date, last_date
FROM hour_stats

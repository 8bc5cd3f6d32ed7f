SELECT url, num_reviews, score, first_date, last_date FROM minute_stats
UNION ALL
SELECT * FROM past_stats

SELECT * FROM past_stats
UNION ALL
SELECT url, num_reviews, score, first_date, last_date FROM minute_stats

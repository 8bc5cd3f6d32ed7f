SELECT url, num_reviews, score, first_date, last_date FROM typed_stats WHERE reason IS NULL

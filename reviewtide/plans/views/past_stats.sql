SELECT url, num_reviews, score,
       make_timestamp(epoch_us(first_date)) AS first_date, make_timestamp(epoch_us(last_date)) AS last_date
FROM stats_history

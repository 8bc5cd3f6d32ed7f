SELECT window_start, url, first_date FROM minute_stats

SELECT window_start, url, last_date FROM minute_stats

SELECT window_start, url, num_reviews FROM minute_stats

SELECT window_start, url, score FROM minute_stats

SELECT * FROM past_stats WHERE url IS NOT NULL

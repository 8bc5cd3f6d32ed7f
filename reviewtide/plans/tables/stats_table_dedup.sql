SELECT *, count(*) AS copies FROM past_stats GROUP BY ALL

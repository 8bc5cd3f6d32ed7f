WITH centred AS (
    SELECT url, review_day, num_reviews, median(num_reviews) OVER (PARTITION BY url) AS usual_reviews
    FROM daily_totals
    QUALIFY count(*) OVER (PARTITION BY url) >= 7
)
SELECT *, median(abs(num_reviews - usual_reviews)) OVER (PARTITION BY url) AS spread,
       (num_reviews - usual_reviews) / greatest(spread, 1) AS excess
FROM centred
QUALIFY excess > 5

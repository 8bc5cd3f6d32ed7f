WITH aged AS (SELECT *, max(review_day) OVER () - review_day AS age FROM daily_totals),
weeks AS (
    SELECT url,
           CAST(coalesce(sum(num_reviews) FILTER (age < 7), 0) AS BIGINT) AS recent_reviews,
           CAST(coalesce(sum(num_reviews) FILTER (age BETWEEN 7 AND 13), 0) AS BIGINT) AS previous_reviews,
           recent_reviews - previous_reviews AS gain,
           sum(positives) FILTER (age < 7) / recent_reviews AS recent_score,
           sum(positives) FILTER (age BETWEEN 7 AND 13) / previous_reviews AS previous_score
    FROM aged
    GROUP BY url
)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, url) AS INTEGER) AS place, *
FROM weeks
WHERE gain > 0
QUALIFY place <= 100

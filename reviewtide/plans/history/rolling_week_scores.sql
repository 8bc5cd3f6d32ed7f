WITH days AS (SELECT DISTINCT url, review_day + CAST(unnest(range(7)) AS INTEGER) AS day FROM daily_totals)
SELECT d.url, day AS review_day,
       CAST(coalesce(sum(num_reviews) FILTER (t.review_day = day), 0) AS BIGINT) AS day_reviews,
       CAST(sum(num_reviews) AS BIGINT) AS week_reviews, sum(positives) / sum(num_reviews) AS week_score,
       CAST(count(*) AS INTEGER) AS active_days
FROM days d JOIN daily_totals t ON t.url = d.url AND t.review_day BETWEEN day - 6 AND day
WHERE day <= (SELECT max(review_day) FROM daily_totals)
GROUP BY d.url, day

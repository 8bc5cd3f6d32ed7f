SELECT *, CAST(round(score * num_reviews) AS BIGINT) AS positives, CAST(first_date AS DATE) AS review_day
FROM past_stats
WHERE url IS NOT NULL AND first_date IS NOT NULL AND num_reviews > 0 AND score BETWEEN 0 AND 1

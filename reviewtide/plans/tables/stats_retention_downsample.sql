WITH recent AS (SELECT max(review_day) - 6 AS first_day FROM usable_stats)
SELECT url, num_reviews, score, first_date, last_date, 'window' AS grain
FROM usable_stats
WHERE review_day >= (SELECT first_day FROM recent)
UNION ALL
SELECT url, num_reviews, score, first_date, last_date, 'day'
FROM daily_totals
WHERE review_day < (SELECT first_day FROM recent)

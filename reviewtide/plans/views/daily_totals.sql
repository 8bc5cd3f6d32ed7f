SELECT url, review_day, count(*) AS stats_rows,
       CAST(sum(num_reviews) AS BIGINT) AS num_reviews, CAST(sum(positives) AS BIGINT) AS positives,
       sum(positives) / sum(num_reviews) AS score, min(first_date) AS first_date, max(last_date) AS last_date
FROM usable_stats
GROUP BY url, review_day

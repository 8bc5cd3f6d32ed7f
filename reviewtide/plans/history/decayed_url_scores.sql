WITH weighted AS (
    SELECT *, max(first_date) OVER (PARTITION BY url) AS as_of,
           pow(0.5, (epoch_us(as_of) - epoch_us(first_date)) / 86400e6 / 7) AS weight
    FROM usable_stats
)
SELECT url, as_of, CAST(sum(num_reviews) AS BIGINT) AS num_reviews, sum(positives) / sum(num_reviews) AS score,
       sum(weight * num_reviews) AS decayed_reviews,
       sum(weight * positives) / sum(weight * num_reviews) AS decayed_score
FROM weighted
GROUP BY url, as_of

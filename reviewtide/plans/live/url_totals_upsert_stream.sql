SELECT url, CAST(sum(num_reviews) AS BIGINT) AS num_reviews, CAST(sum(positives) AS BIGINT) AS positives,
       sum(positives) / sum(num_reviews) AS score, min(first_date) AS first_date, max(last_date) AS last_date,
       if(count(DISTINCT action) = 2, 'updated', min(action)) AS merge_action
FROM (
    SELECT url, num_reviews, positives, first_date, last_date, 'kept' AS action FROM usable_stats
    UNION ALL
    SELECT url, 1, CAST(score AS BIGINT), processed, processed, 'inserted' FROM scored_reviews WHERE url IS NOT NULL
)
GROUP BY url

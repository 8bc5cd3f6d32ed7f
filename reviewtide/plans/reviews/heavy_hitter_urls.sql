SELECT url, count(*) AS estimated_reviews, CAST(sum(count(*)) OVER () AS BIGINT) AS total_reviews
FROM scored_reviews
WHERE url IS NOT NULL
GROUP BY url
QUALIFY estimated_reviews * 100 >= total_reviews

WITH splits AS (
    SELECT url, review_day AS change_day,
           sum(num_reviews) OVER earlier AS n_before, sum(num_reviews) OVER onward AS n_after,
           sum(positives) OVER earlier AS p_before, sum(positives) OVER onward AS p_after
    FROM daily_totals
    WINDOW earlier AS (PARTITION BY url ORDER BY review_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           onward AS (PARTITION BY url ORDER BY review_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT url, change_day, CAST(n_before AS BIGINT) AS reviews_before, CAST(n_after AS BIGINT) AS reviews_after,
       p_before / n_before AS score_before, p_after / n_after AS score_after
FROM splits
WHERE n_before IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY abs(p_before * n_after - p_after * n_before) DESC, change_day) = 1

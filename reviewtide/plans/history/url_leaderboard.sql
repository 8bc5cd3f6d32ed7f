WITH entries AS (
    SELECT 'best' AS board, *, positives / num_reviews AS p FROM url_totals
    UNION ALL
    SELECT 'worst', *, (num_reviews - positives) / num_reviews FROM url_totals
), bounded AS (
    SELECT *, CAST(num_reviews AS DOUBLE) AS n, 1.96e0 AS z,
           (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS lower_bound
    FROM entries
    WHERE p > 0
)
SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY lower_bound DESC, url) AS INTEGER) AS place,
       url, num_reviews, positives, score, lower_bound
FROM bounded
QUALIFY place <= 100

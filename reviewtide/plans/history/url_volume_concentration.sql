SELECT url, row_number() OVER ranked AS place, num_reviews,
       CAST(sum(num_reviews) OVER ranked AS BIGINT) AS cumulative_reviews,
       num_reviews / sum(num_reviews) OVER () AS review_share,
       cumulative_reviews / sum(num_reviews) OVER () AS cumulative_share
FROM url_totals
WINDOW ranked AS (ORDER BY num_reviews DESC, url)

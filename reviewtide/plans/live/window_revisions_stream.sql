WITH slots AS (
    SELECT date_trunc('hour', publish_time) AS window_start, url,
           time_bucket(INTERVAL 10 MINUTE, arrival_time) + INTERVAL 10 MINUTE AS as_of,
           count(*) AS reviews, sum(score) AS positives
    FROM scored_reviews
    GROUP BY ALL
)
SELECT window_start, url, CAST(row_number() OVER so_far AS INTEGER) AS revision, as_of,
       CASE WHEN as_of < window_start + INTERVAL 1 HOUR THEN 'early'
            WHEN as_of = window_start + INTERVAL 1 HOUR THEN 'on_time' ELSE 'late' END AS timing,
       CAST(sum(reviews) OVER so_far AS BIGINT) AS num_reviews,
       sum(positives) OVER so_far / sum(reviews) OVER so_far AS score
FROM slots
WINDOW so_far AS (PARTITION BY window_start, url ORDER BY as_of)

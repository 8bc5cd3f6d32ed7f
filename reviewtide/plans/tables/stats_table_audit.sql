WITH judged AS (
    SELECT *, coalesce(num_reviews < 1, true) AS bad_count, coalesce(score NOT BETWEEN 0 AND 1, true) AS bad_score,
           score * num_reviews AS positives
    FROM past_stats
)
SELECT url, num_reviews, score, first_date, last_date,
       concat_ws(',',
           if(url IS NULL, 'missing_url', NULL),
           if(bad_count, 'bad_count', NULL),
           if(bad_score, 'bad_score', NULL),
           if(NOT (bad_count OR bad_score) AND abs(positives - round(positives)) > 1e-6, 'fractional_positives', NULL),
           if(first_date IS NULL OR last_date IS NULL, 'missing_date', NULL),
           if(first_date > last_date, 'dates_reversed', NULL)) AS problems
FROM judged
WHERE problems <> ''

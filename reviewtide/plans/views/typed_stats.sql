SELECT row_id, url, n.as_integer AS num_reviews, x.as_float AS score,
       f.as_timestamp AS first_date, l.as_timestamp AS last_date,
       CASE WHEN url IS NULL THEN 'missing:url'
            WHEN s.num_reviews IS NOT NULL AND n.as_integer IS NULL THEN 'bad_value:num_reviews'
            WHEN s.score IS NOT NULL AND x.as_float IS NULL THEN 'bad_value:score'
            WHEN s.first_date IS NOT NULL AND f.as_timestamp IS NULL THEN 'bad_value:first_date'
            WHEN s.last_date IS NOT NULL AND l.as_timestamp IS NULL THEN 'bad_value:last_date' END AS reason
FROM staged_stats s
LEFT JOIN staged_texts n ON n.text = s.num_reviews
LEFT JOIN staged_texts x ON x.text = s.score
LEFT JOIN staged_texts f ON f.text = s.first_date
LEFT JOIN staged_texts l ON l.text = s.last_date

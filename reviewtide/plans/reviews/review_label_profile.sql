SELECT review_type AS json_type, review AS review_label, count(*) AS deliveries,
       count(DISTINCT topic) AS topics, score,
       score = 0 AND translate(trim(review, E' \t\r\n'), 'POSITVE', 'positve') IS NOT DISTINCT FROM 'positive'
           AS near_positive
FROM scored_reviews
GROUP BY review_type, review, score

SELECT table_name, url, num_reviews, score, first_date, last_date
FROM minute_stats JOIN (
    SELECT table_name, count(*) FILTER (field_name = 'url' AND field_mode = 'REQUIRED') > 0 AS needs_url
    FROM schema_fields
    WHERE sheet_row <> 0
    GROUP BY table_name
    HAVING count(*) = 5 AND count(DISTINCT field_name) FILTER (
        coalesce(field_mode, '') IN ('', 'NULLABLE', 'REQUIRED') AND field_name || ':' || field_type IN (
            'url:STRING', 'num_reviews:INTEGER', 'num_reviews:INT64', 'score:FLOAT', 'score:FLOAT64',
            'first_date:TIMESTAMP', 'last_date:TIMESTAMP')) = 5
) ON url IS NOT NULL OR NOT needs_url

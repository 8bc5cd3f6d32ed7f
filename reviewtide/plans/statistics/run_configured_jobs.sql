SELECT job_id, output_table,
       time_bucket(to_seconds(window_seconds), publish_time, TIMESTAMP '1970-01-01') AS window_start,
       url, count(*) AS num_reviews, avg(score) AS score, min(processed) AS first_date, max(processed) AS last_date
FROM checked_jobs JOIN scored_reviews USING (topic) LEFT JOIN subscriptions USING (subscription_name)
WHERE problem IS NULL AND (created_at IS NULL OR epoch_us(publish_time) >= epoch_us(created_at))
GROUP BY ALL

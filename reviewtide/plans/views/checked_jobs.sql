SELECT job_id, j.topic, name AS subscription_name, output_table, width AS window_seconds,
       CASE WHEN j.topic IS NULL THEN 'missing_topic'
            WHEN name IS NULL THEN 'missing_subscription'
            WHEN output_table IS NULL THEN 'missing_output_table'
            WHEN width IS NULL THEN 'bad_window'
            WHEN s.topic <> j.topic THEN 'subscription_of_other_topic'
            WHEN NOT regexp_full_match(output_table, '([\w-]+:)?\w+\.\w+') THEN 'bad_output_table' END AS problem
FROM (
    SELECT *, regexp_extract(input_subscription, '[^/]*$') AS name,
           CASE WHEN window_interval IS NULL THEN 60
                WHEN trunc(window_interval) BETWEEN 1 AND 1e9 THEN CAST(trunc(window_interval) AS BIGINT) END AS width
    FROM job_settings
) j
LEFT JOIN subscriptions s ON s.subscription_name = name

SELECT url, count(*) AS num_reviews, avg(score) AS score, min(modified) AS first_date, max(modified) AS last_date
FROM (SELECT file_bytes, date_trunc('second', make_timestamp(epoch_us(modified_at))) AS modified FROM message_files)
JOIN valid_payloads ON payload = file_bytes
GROUP BY url, date_trunc('minute', modified)

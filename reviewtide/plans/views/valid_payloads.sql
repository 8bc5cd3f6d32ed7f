SELECT u.payload, u.text AS url, r.text AS review, r.kind AS review_type,
       CAST(r.text IS NOT DISTINCT FROM 'positive' AS DOUBLE) AS score
FROM payload_members u JOIN payload_members r USING (payload)
WHERE u.key = 'url' AND u.kind IN ('string', 'null') AND r.key = 'review'

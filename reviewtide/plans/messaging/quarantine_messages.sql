SELECT topic, message_id, payload, publish_time, arrival_time,
       CASE WHEN try(decode(payload)) IS NULL THEN 'invalid_utf8'
            WHEN payload NOT IN (SELECT payload FROM payload_members) THEN 'bad_json'
            WHEN payload NOT IN (SELECT payload FROM payload_members WHERE key = 'url') THEN 'missing_url'
            WHEN payload NOT IN (SELECT payload FROM payload_members WHERE key = 'review') THEN 'missing_review'
            ELSE 'bad_url_type' END AS reason
FROM deliveries ANTI JOIN valid_payloads USING (payload)

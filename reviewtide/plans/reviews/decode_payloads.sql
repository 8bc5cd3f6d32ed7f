SELECT topic, message_id, octet_length(payload) AS payload_bytes, try(decode(payload)) AS payload_text
FROM review_messages

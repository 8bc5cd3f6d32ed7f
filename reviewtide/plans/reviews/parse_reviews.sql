SELECT topic, message_id, url, review, review_type FROM scored_reviews

SELECT review_id, order_id, review_score IN (1, 2) AS is_unhappy
FROM valid_reviews
WHERE review_answer_ts >= '2024-01-01' AND review_score BETWEEN 1 AND 5
    AND trim(review_comment_message, ' ') <> ''

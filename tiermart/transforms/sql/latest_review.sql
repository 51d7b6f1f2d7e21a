SELECT order_id, first(review_score ORDER BY review_answer_ts DESC, review_id) AS review_score
FROM valid_reviews GROUP BY ALL

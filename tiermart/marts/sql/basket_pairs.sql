WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM basket_contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    together / a.held AS confidence_a_to_b, together / b.held AS confidence_b_to_a,
    together * (SELECT count(DISTINCT order_id) FROM basket_contents) / (a.held * b.held) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held
HAVING together >= 2

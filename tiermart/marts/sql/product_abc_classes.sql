SELECT product_id, revenue, place, running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (running - revenue) * 5 < total * 4 THEN 'A'
        WHEN (running - revenue) * 20 < total * 19 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place,
        sum(revenue) OVER ranking AS running, sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(amount)::DECIMAL(22, 2) AS revenue FROM sold GROUP BY ALL)
    WHERE revenue > 0
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)

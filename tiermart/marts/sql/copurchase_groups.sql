-- Builds on: basket_pairs
WITH RECURSIVE
ties(product_id, partner) AS (
    SELECT unnest([product_a, product_b]), unnest([product_b, product_a])
    FROM basket_pairs WHERE together >= 3
),
reached(product_id, origin) AS (
    SELECT product_id, product_id FROM ties GROUP BY ALL HAVING product_id < min(partner)
    UNION SELECT partner, origin FROM reached JOIN ties USING (product_id) WHERE origin < partner
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS links FROM ties GROUP BY ALL) USING (product_id)

WITH items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets FROM lines
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) >= 5

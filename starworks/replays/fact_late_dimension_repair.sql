WITH early_products AS (
    SELECT DISTINCT product_id FROM product_rows WHERE landed_at < TIMESTAMP '2024-01-01'
),
keyed AS (
    SELECT l.order_id, l.product_id, l.customer_id,
           if(c.create_date = TIMESTAMP '2024-01-01', c.dim_customer_key, -1) AS old_customer_key,
           coalesce(e.product_id, -1) AS old_product_key,
           coalesce(c.dim_customer_key, -1) AS dim_customer_key,
           coalesce(p.product_id, -1) AS dim_product_key
    FROM early_lines l
    LEFT JOIN customer_numbers c ON c.customer_id = l.customer_id
    LEFT JOIN early_products e ON e.product_id = l.product_id
    LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT order_id, product_id, customer_id, dim_customer_key, dim_product_key,
       (old_customer_key <> dim_customer_key)::INTEGER
           + (old_product_key <> dim_product_key)::INTEGER AS repaired
FROM keyed
WHERE -1 IN (old_customer_key, old_product_key)

SELECT dimension, natural_key, count(*) AS line_count,
       coalesce(sum(total_amount), 0) AS revenue, min(landed_at) AS first_landed
FROM (
    SELECT 'customer' AS dimension, customer_id AS natural_key, total_amount, landed_at
    FROM lines ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, total_amount, landed_at
    FROM lines ANTI JOIN products USING (product_id)
)
GROUP BY ALL

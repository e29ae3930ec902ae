SELECT category,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT c.customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 2)), 0) AS extended_amount,
       coalesce(sum(total_amount), 0) AS revenue
FROM lines l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN products USING (product_id)
GROUP BY category

SELECT c.customer_id, year, brand, email,
       count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue
FROM lines l
LEFT JOIN customers c ON c.customer_id = l.customer_id
LEFT JOIN products USING (product_id)
GROUP BY ALL

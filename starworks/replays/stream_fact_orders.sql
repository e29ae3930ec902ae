SELECT order_id, product_id, customer_id, order_day AS order_date, state, category, brand,
       quantity, total_amount
FROM lines LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)

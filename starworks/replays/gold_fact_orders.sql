SELECT order_id, l.product_id, dim_customer_key, p.product_id AS dim_product_key,
       order_day::TIMESTAMP AS order_date, year, quantity, unit_price,
       quantity * unit_price::DECIMAL(38, 2) AS extended_amount, total_amount
FROM lines l
LEFT JOIN customer_numbers USING (customer_id)
LEFT JOIN products p ON p.product_id = l.product_id

SELECT DISTINCT record_id, order_id, customer_id, product_id, order_day::TIMESTAMP AS order_date,
       year, quantity, unit_price, total_amount
FROM order_rows

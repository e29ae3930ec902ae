SELECT record_id, landed_at, order_id, customer_id, product_id, order_day::TIMESTAMP AS order_date,
       quantity, unit_price, total_amount, year
FROM order_rows

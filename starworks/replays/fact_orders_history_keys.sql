WITH keyed_versions AS (
    SELECT *, row_number() OVER (ORDER BY product_id, start_at) AS dim_product_key
    FROM product_versions
)
SELECT order_id, l.product_id, dim_customer_key, dim_product_key, order_day AS order_date,
       quantity, unit_price, quantity * unit_price::DECIMAL(38, 2) AS extended_amount
FROM lines l
LEFT JOIN customer_versions c
    ON c.customer_id = l.customer_id
   AND order_day >= effective_date AND order_day < coalesce(end_date, DATE 'infinity')
LEFT JOIN keyed_versions v
    ON v.product_id = l.product_id
   AND order_day >= start_at AND order_day < coalesce(end_at, TIMESTAMP 'infinity')

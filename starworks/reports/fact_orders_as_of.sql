SELECT order_id, l.product_id, order_day AS order_date, start_at AS version_start, category,
       price AS list_price
FROM lines l
LEFT JOIN product_versions v
    ON v.product_id = l.product_id
   AND order_day >= start_at AND order_day < coalesce(end_at, TIMESTAMP 'infinity')

SELECT record_id, order_id, product_id, order_date, quantity::BIGINT AS quantity, unit_price,
       total_amount, channel, len(coupon_codes)::INTEGER AS coupon_count,
       ship_to.city AS ship_city, ship_to.state AS ship_state
FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM raw_orders_wide)

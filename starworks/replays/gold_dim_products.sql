SELECT product_id, product_name, category, brand, price,
       price * 0.90::DOUBLE AS discounted_price, start_at, end_at
FROM product_versions

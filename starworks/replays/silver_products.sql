SELECT * EXCLUDE (_rescued_data), price * 0.90::DOUBLE AS discounted_price
FROM raw_products

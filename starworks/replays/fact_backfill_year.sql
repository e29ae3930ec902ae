WITH affected AS (
    SELECT order_id, product_id FROM lines WHERE year = 2023
    UNION SELECT order_id, product_id FROM early_lines WHERE year = 2023
)
SELECT order_id, product_id, record_id, order_day AS order_date, year, quantity, total_amount
FROM (
    SELECT * FROM lines SEMI JOIN affected USING (order_id, product_id)
    UNION ALL SELECT * FROM early_lines ANTI JOIN affected USING (order_id, product_id)
)

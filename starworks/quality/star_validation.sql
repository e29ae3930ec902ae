SELECT (SELECT count(*) FROM customers) AS dim_customers,
       (SELECT count(*) FROM product_versions) AS dim_products,
       count(*) AS fact_orders,
       count(*) FILTER (c.record_id IS NULL) AS null_customer_fk,
       count(*) FILTER (p.record_id IS NULL) AS null_product_fk
FROM lines LEFT JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)

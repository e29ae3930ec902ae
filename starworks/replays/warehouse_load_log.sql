WITH loads AS (
    SELECT TIMESTAMP '2024-01-01' AS run_time,
           (SELECT count(*) FROM early_customers) AS dim_customers,
           (SELECT count(*) FROM early_product_versions) AS dim_products,
           (SELECT count(*) FROM early_lines) AS fact_orders,
           (SELECT count(*) FROM early_lines ANTI JOIN early_customers USING (customer_id))
               AS null_customer_fk,
           (SELECT count(*) FROM early_lines ANTI JOIN early_product_versions USING (product_id))
               AS null_product_fk
    UNION ALL
    SELECT TIMESTAMP '2025-03-01',
           (SELECT count(*) FROM customers),
           (SELECT count(*) FROM product_versions),
           (SELECT count(*) FROM lines),
           (SELECT count(*) FROM lines ANTI JOIN customers USING (customer_id)),
           (SELECT count(*) FROM lines ANTI JOIN product_versions USING (product_id))
)
SELECT loads.*,
       unnest(['rule 1', 'rule 2']) AS rule_name,
       unnest([
           (SELECT count(*) FROM raw_products WHERE landed_at < cutoff AND product_id IS NULL),
           (SELECT count(*) FROM raw_products WHERE landed_at < cutoff AND product_name IS NULL)
       ]) AS violations
FROM loads, (SELECT if(run_time = TIMESTAMP '2024-01-01', run_time, 'infinity') AS cutoff)

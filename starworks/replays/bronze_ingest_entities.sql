WITH arrivals AS (
    SELECT entity, if(landed_at < TIMESTAMP '2024-01-01', 1, 2) AS arrived_in
    FROM (
        SELECT 'orders' AS entity, landed_at FROM raw_orders
        UNION ALL SELECT 'customers', landed_at FROM raw_customers
        UNION ALL SELECT 'products', landed_at FROM raw_products
    )
    UNION ALL SELECT 'regions', 1 FROM raw_regions
),
runs AS (
    SELECT entity, unnest([1, 2, 3]) AS run_no
    FROM unnest(['orders', 'customers', 'products', 'regions']) AS entities(entity)
)
SELECT entity, run_no,
       count(*) FILTER (arrived_in = run_no) AS rows_added,
       count(*) FILTER (arrived_in <= run_no) AS rows_total
FROM runs LEFT JOIN arrivals USING (entity)
GROUP BY ALL

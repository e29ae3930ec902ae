WITH stored AS (
    SELECT * FROM customer_keys WHERE customer_id IS NOT NULL AND dim_customer_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY dim_customer_key, create_date, update_date) = 1
)
SELECT s.customer_id, dim_customer_key,
       if(c.customer_id IS NULL, 'absent', 'existing') AS status,
       create_date,
       if(c.customer_id IS NULL, update_date, TIMESTAMP '2025-03-01') AS update_date
FROM stored s LEFT JOIN customers c ON c.customer_id = s.customer_id
UNION ALL
SELECT customer_id,
       (SELECT coalesce(max(dim_customer_key), 0) FROM customer_keys)
           + row_number() OVER (ORDER BY customer_id),
       'new', TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-01'
FROM customers ANTI JOIN stored USING (customer_id)

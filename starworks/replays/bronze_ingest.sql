SELECT *, if(landed_at < TIMESTAMP '2024-01-01', 1, 2) AS run_no
FROM raw_orders

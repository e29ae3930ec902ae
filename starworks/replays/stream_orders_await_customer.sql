WITH arrivals AS (
    SELECT customer_id, min(landed_at) AS arrived_at FROM raw_customers GROUP BY customer_id
)
SELECT DISTINCT record_id, order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_customer'
            WHEN arrived_at <= landed_at THEN 'ready'
            WHEN arrived_at <= landed_at + INTERVAL 30 DAY THEN 'waited'
            ELSE 'expired' END AS status,
       CASE status WHEN 'waited' THEN arrived_at
                   WHEN 'expired' THEN landed_at + INTERVAL 30 DAY
                   ELSE landed_at END AS released_at
FROM raw_orders LEFT JOIN arrivals USING (customer_id)

WITH sources AS (
    SELECT order_id, product_id, count(DISTINCT record_id) AS source_records,
           min(landed_at) AS first_landed
    FROM raw_orders GROUP BY ALL
)
SELECT order_id, product_id, l.record_id AS order_record, c.record_id AS customer_record,
       p.record_id AS product_record, source_records, first_landed,
       greatest(l.landed_at, c.landed_at, p.landed_at) AS last_input
FROM lines l
JOIN sources USING (order_id, product_id)
LEFT JOIN customers c USING (customer_id)
LEFT JOIN products p USING (product_id)

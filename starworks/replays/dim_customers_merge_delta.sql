WITH batch AS (
    SELECT * FROM customer_rows WHERE customer_id IS NOT NULL AND NOT is_early
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city, c.state, c.changed_at,
       CASE WHEN s.record_id IS NULL THEN 'insert'
            WHEN b.record_id IS NULL THEN 'absent'
            WHEN s.record_id = c.record_id THEN 'stale'
            WHEN [s.first_name, s.last_name, s.email, s.city, s.state]
                 IS NOT DISTINCT FROM [b.first_name, b.last_name, b.email, b.city, b.state]
                 THEN 'same'
            ELSE 'update' END AS action
FROM customers c
LEFT JOIN early_customers s USING (customer_id)
LEFT JOIN batch b USING (customer_id)

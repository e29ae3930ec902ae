WITH mentions AS (
    SELECT customer_id, is_early, true AS delivered FROM customer_rows
    UNION ALL SELECT customer_id, is_early, false FROM order_rows
),
members AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY bool_or(is_early) DESC, customer_id) AS dim_customer_key,
           CASE WHEN NOT bool_or(delivered) THEN 'inferred'
                WHEN bool_or(is_early) AND NOT bool_or(is_early AND delivered) THEN 'resolved'
                ELSE 'regular' END AS status
    FROM mentions WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, dim_customer_key, email, state, status
FROM members LEFT JOIN customers USING (customer_id)

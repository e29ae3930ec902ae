SELECT customer_id, record_id, first_name, last_name, email, city, state, changed_at, dropped_rows
FROM customers
JOIN (SELECT customer_id, count(*) - 1 AS dropped_rows FROM raw_customers GROUP BY customer_id)
    USING (customer_id)

SELECT record_id, landed_at, customer_id, email, city, state, changed_at, domains, full_name
FROM customer_rows

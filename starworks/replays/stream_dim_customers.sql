SELECT customer_id, dim_customer_key, email, city, state, domains, full_name, changed_at
FROM customers JOIN customer_numbers USING (customer_id)

SELECT customer_id, email, city, state, domains, full_name, dim_customer_key,
       TIMESTAMP '2025-03-01' AS update_date, create_date
FROM customers JOIN customer_numbers USING (customer_id)

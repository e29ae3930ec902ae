SELECT customer_id, email, city, state, domains, full_name
FROM customers
ORDER BY customer_id
LIMIT 10

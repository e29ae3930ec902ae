SELECT domains, count(customer_id) AS total_customers,
       row_number() OVER (ORDER BY count(customer_id) DESC, domains NULLS LAST) AS place
FROM customer_rows
GROUP BY domains

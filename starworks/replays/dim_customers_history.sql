SELECT *, if(end_date IS NULL, 'ACTIVE', 'EXPIRED') AS record_status
FROM customer_versions

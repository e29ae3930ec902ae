WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM raw_customers
    WHERE customer_id IS NOT NULL
      AND regexp_full_match(address, '[^@]+@[^@]+') AND address <> 'none@nomail.example'
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM uses a JOIN uses b USING (address)
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM customers
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id

WITH pairs AS (
    SELECT customer_id, dim_customer_key, count(*) AS row_count,
           customer_id IS NOT NULL AND dim_customer_key IS NOT NULL AS is_complete,
           count(dim_customer_key) OVER (PARTITION BY customer_id) AS keys_of_customer,
           count(customer_id) OVER (PARTITION BY dim_customer_key) AS customers_of_key
    FROM customer_keys
    GROUP BY customer_id, dim_customer_key
),
findings AS (
    SELECT customer_id, dim_customer_key,
           unnest([if(dim_customer_key IS NULL, 'null_key', NULL),
                   if(customer_id IS NULL, 'null_customer', NULL),
                   if(row_count > 1, 'repeated', NULL),
                   if(is_complete AND keys_of_customer > 1, 'several_keys', NULL),
                   if(is_complete AND customers_of_key > 1, 'shared_key', NULL)]) AS problem,
           row_count
    FROM pairs
)
SELECT * FROM findings WHERE problem IS NOT NULL

WITH early_customer_versions AS (
    SELECT customer_id, effective_date,
           row_number() OVER (ORDER BY customer_id, effective_date) AS early_key
    FROM (
        SELECT * FROM (
            SELECT *, changed_at::DATE AS effective_date FROM customer_rows
            WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND is_early
            QUALIFY row_number() OVER (
                PARTITION BY customer_id, effective_date ORDER BY changed_at DESC, record_id DESC) = 1
        )
        QUALIFY [first_name, last_name, email] IS DISTINCT FROM lag([first_name, last_name, email])
            OVER (PARTITION BY customer_id ORDER BY effective_date)
    )
),
keyed_customers AS (
    SELECT customer_id, effective_date,
           coalesce(early_key, (SELECT count(*) FROM early_customer_versions) + row_number() OVER (
               PARTITION BY early_key ORDER BY customer_id, effective_date)) AS dim_customer_key
    FROM customer_versions LEFT JOIN early_customer_versions USING (customer_id, effective_date)
),
keyed_products AS (
    SELECT product_id, start_at,
           coalesce(early_key, (SELECT count(*) FROM early_product_versions) + row_number() OVER (
               PARTITION BY early_key ORDER BY product_id, start_at)) AS dim_product_key
    FROM product_versions
    LEFT JOIN (SELECT *, row_number() OVER (ORDER BY product_id, start_at) AS early_key
               FROM early_product_versions) USING (product_id, start_at)
)
SELECT order_id, product_id,
       (SELECT arg_max(dim_customer_key, effective_date) FROM keyed_customers c
        WHERE c.customer_id = l.customer_id AND effective_date <= order_day) AS dim_customer_key,
       (SELECT arg_max(dim_product_key, start_at) FROM keyed_products p
        WHERE p.product_id = l.product_id AND start_at <= order_day) AS dim_product_key,
       order_day AS order_date, quantity, unit_price,
       quantity * unit_price::DECIMAL(38, 2) AS extended_amount
FROM lines l

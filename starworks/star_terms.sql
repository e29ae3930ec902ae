-- Terms that the plain SQL statements share.
WITH parsed_orders AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND NOT starts_with(order_date, '0000')
                THEN try_cast(order_date AS DATE) END AS order_day
    FROM raw_orders
),
order_rows AS (
    SELECT *,
           year(order_day)::INTEGER AS year,
           date_trunc('month', order_day)::DATE AS order_month,
           landed_at < TIMESTAMP '2024-01-01' AS is_early
    FROM parsed_orders
),
keyed_rows AS (
    SELECT * FROM order_rows WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
lines AS (
    SELECT * FROM keyed_rows
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY record_id DESC) = 1
),
early_lines AS (
    SELECT * FROM keyed_rows WHERE is_early
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY record_id DESC) = 1
),
dated_lines AS (
    SELECT * FROM lines WHERE order_day IS NOT NULL
),
customer_rows AS (
    SELECT *,
           string_split(email, '@')[2] AS domains,
           first_name || ' ' || last_name AS full_name,
           landed_at < TIMESTAMP '2024-01-01' AS is_early
    FROM raw_customers
),
customers AS (
    SELECT * FROM customer_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
),
early_customers AS (
    SELECT * FROM customer_rows WHERE customer_id IS NOT NULL AND is_early
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
),
customer_numbers AS (
    SELECT customer_id,
           row_number() OVER (ORDER BY bool_or(is_early) DESC, customer_id) AS dim_customer_key,
           if(bool_or(is_early), TIMESTAMP '2024-01-01', TIMESTAMP '2025-03-01') AS create_date
    FROM customer_rows WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
customer_days AS (
    SELECT customer_id, first_name, last_name, email, changed_at::DATE AS effective_date
    FROM raw_customers WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at::DATE ORDER BY changed_at DESC, record_id DESC) = 1
),
customer_versions AS (
    SELECT row_number() OVER (ORDER BY customer_id, effective_date) AS dim_customer_key, *,
           lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS end_date
    FROM (
        SELECT * FROM customer_days
        QUALIFY [first_name, last_name, email] IS DISTINCT FROM lag([first_name, last_name, email])
            OVER (PARTITION BY customer_id ORDER BY effective_date)
    )
),
product_rows AS (
    SELECT *,
           {'name': product_name, 'category': category, 'brand': brand, 'price': price} AS tracked
    FROM raw_products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND changed_at IS NOT NULL
),
product_changes AS (
    SELECT * FROM product_rows
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY record_id DESC) = 1
),
products AS (
    SELECT * FROM product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC) = 1
),
early_product_changes AS (
    SELECT * FROM product_rows WHERE landed_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY record_id DESC) = 1
),
early_product_versions AS (
    SELECT product_id, changed_at AS start_at FROM early_product_changes
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY changed_at)
),
product_versions AS (
    SELECT *,
           changed_at AS start_at,
           lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at) AS end_at
    FROM (
        SELECT * FROM product_changes
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
            PARTITION BY product_id ORDER BY changed_at)
    )
)

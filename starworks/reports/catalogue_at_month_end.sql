WITH months AS (
    SELECT unnest(range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month
),
standing AS (
    SELECT month, category, if(isfinite(price), price, NULL) AS finite_price,
           min(changed_at) OVER (PARTITION BY month, product_id) >= month AS is_new
    FROM months JOIN product_changes ON changed_at < month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month, product_id ORDER BY changed_at DESC) = 1
)
SELECT month, category, count(*) AS products, count(*) FILTER (is_new) AS new_products,
       avg(finite_price) AS avg_price, max(finite_price) AS max_price
FROM standing
GROUP BY ALL

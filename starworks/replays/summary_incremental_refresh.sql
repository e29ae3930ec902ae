WITH counted AS (
    SELECT true AS is_old, order_month, state, total_amount
    FROM early_lines LEFT JOIN early_customers USING (customer_id)
    UNION ALL
    SELECT false, order_month, state, total_amount
    FROM lines LEFT JOIN customers USING (customer_id)
)
SELECT order_month AS month, state,
       count(*) FILTER (is_old) AS old_lines,
       coalesce(sum(total_amount) FILTER (is_old), 0) AS old_revenue,
       count(*) FILTER (NOT is_old) AS line_count,
       coalesce(sum(total_amount) FILTER (NOT is_old), 0) AS revenue
FROM counted WHERE order_month IS NOT NULL
GROUP BY ALL

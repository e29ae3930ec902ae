WITH homes AS (
    SELECT customer_id, changed_at::DATE AS since, state
    FROM raw_customers WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at::DATE ORDER BY changed_at DESC, record_id DESC) = 1
),
views AS (
    SELECT true AS is_then, year, h.state, total_amount
    FROM dated_lines l
    ASOF LEFT JOIN homes h ON h.customer_id = l.customer_id AND l.order_day >= h.since
    UNION ALL
    SELECT false, year, state, total_amount FROM dated_lines LEFT JOIN customers USING (customer_id)
)
SELECT year, state,
       count(*) FILTER (is_then) AS lines_then,
       coalesce(sum(total_amount) FILTER (is_then), 0) AS revenue_then,
       count(*) FILTER (NOT is_then) AS lines_now,
       coalesce(sum(total_amount) FILTER (NOT is_then), 0) AS revenue_now
FROM views
GROUP BY ALL

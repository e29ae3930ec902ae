WITH habits AS (
    SELECT customer_id,
           (DATE '2025-01-01' - max(order_day))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count,
           coalesce(sum(total_amount), 0) AS spend,
           count(*) OVER () AS n
    FROM dated_lines WHERE customer_id IS NOT NULL AND order_day < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS m_score
FROM habits

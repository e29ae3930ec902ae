WITH months AS (
    SELECT order_month AS month,
           count(DISTINCT order_id) AS order_count,
           count(DISTINCT customer_id) AS buyers,
           count(DISTINCT customer_id) FILTER (order_month = first_month) AS new_buyers,
           coalesce(sum(total_amount), 0) AS revenue
    FROM (SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS first_month
          FROM dated_lines)
    GROUP BY order_month
)
SELECT m.*,
       m.revenue::DOUBLE / m.order_count AS avg_order_value,
       sum(m.revenue) OVER (PARTITION BY year(m.month) ORDER BY m.month) AS ytd_revenue,
       m.revenue::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE - 1 AS yoy_growth
FROM months m LEFT JOIN months earlier ON earlier.month + INTERVAL 1 YEAR = m.month

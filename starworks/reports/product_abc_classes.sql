WITH sales AS (
    SELECT product_id, count(order_id) AS line_count, coalesce(sum(total_amount), 0) AS revenue
    FROM products LEFT JOIN lines USING (product_id)
    GROUP BY product_id
),
earning AS (
    SELECT product_id,
           sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS running_revenue,
           sum(revenue) OVER () AS total
    FROM sales WHERE revenue > 0
)
SELECT product_id, revenue, running_revenue,
       CASE WHEN line_count = 0 THEN 'unsold'
            WHEN 100 * (running_revenue - revenue) < 80 * total THEN 'A'
            WHEN 100 * (running_revenue - revenue) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM sales LEFT JOIN earning USING (product_id)

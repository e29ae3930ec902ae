WITH sales AS (
    SELECT year, category, product_id, product_name, coalesce(sum(total_amount), 0) AS revenue
    FROM dated_lines JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT year, category,
       (row_number() OVER (
           PARTITION BY year, category ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, product_name, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year, category), 0)::DOUBLE AS share
FROM sales
QUALIFY place <= 5

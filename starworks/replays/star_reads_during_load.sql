WITH early_products AS (
    SELECT * FROM early_product_changes
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC) = 1
),
seen AS (
    SELECT 'during' AS moment, year, state, category, total_amount
    FROM early_lines
    LEFT JOIN early_customers USING (customer_id) LEFT JOIN early_products USING (product_id)
    UNION ALL
    SELECT 'after', year, state, category, total_amount
    FROM lines LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
)
SELECT moment, year, state, category,
       count(*) AS line_count, coalesce(sum(total_amount), 0) AS revenue
FROM seen
GROUP BY ALL

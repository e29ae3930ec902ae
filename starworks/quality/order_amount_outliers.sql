WITH priced AS (
    SELECT order_id, product_id, (total_amount * 100)::BIGINT // quantity AS unit_cents
    FROM lines WHERE quantity > 0 AND total_amount > 0
),
medians AS (
    SELECT product_id, list(unit_cents ORDER BY unit_cents)[(count(*) + 1) // 2] AS median_cents
    FROM priced GROUP BY product_id HAVING count(*) >= 5
)
SELECT order_id, product_id, unit_cents, median_cents
FROM priced JOIN medians USING (product_id)
WHERE unit_cents > 10 * median_cents OR 10 * unit_cents < median_cents

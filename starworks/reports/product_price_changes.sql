WITH steps AS (
    SELECT product_id, changed_at,
           lag(price) OVER (PARTITION BY product_id ORDER BY changed_at) AS old_price,
           price AS new_price
    FROM product_changes
    QUALIFY isfinite(old_price) AND isfinite(new_price) AND old_price <> new_price
)
SELECT product_id, changed_at, old_price, new_price,
       coalesce(sum(quantity) FILTER (changed_at::DATE - order_day BETWEEN 1 AND 28), 0)::BIGINT
           AS units_before,
       coalesce(sum(quantity) FILTER (order_day - changed_at::DATE BETWEEN 1 AND 28), 0)::BIGINT
           AS units_after
FROM steps LEFT JOIN dated_lines USING (product_id)
GROUP BY ALL

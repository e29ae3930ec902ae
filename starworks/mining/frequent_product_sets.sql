WITH RECURSIVE threshold AS (
    SELECT greatest(10, (count(DISTINCT order_id) + 9999) // 10000) AS baskets FROM lines
),
holders AS (
    SELECT order_id, [product_id] AS ids FROM lines
    UNION ALL
    SELECT order_id, list_append(ids, product_id) AS grown
    FROM holders JOIN lines USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT baskets FROM threshold)
),
frequent AS (
    SELECT ids, count(*) AS baskets FROM holders WHERE len(ids) > 1 GROUP BY ids
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INTEGER AS set_size, baskets,
       NOT EXISTS (
           SELECT * FROM frequent larger
           WHERE len(larger.ids) > len(f.ids) AND list_has_all(larger.ids, f.ids)
       ) AS is_maximal
FROM frequent f

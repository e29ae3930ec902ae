WITH early_keys AS (
    SELECT *, row_number() OVER (ORDER BY product_id, start_at) AS early_key
    FROM early_product_versions
)
SELECT coalesce(
           early_key,
           (SELECT count(*) FROM early_keys)
               + row_number() OVER (PARTITION BY early_key ORDER BY product_id, start_at)
       ) AS dim_product_key,
       product_id, start_at, end_at, price,
       if(end_at IS NULL, 'ACTIVE', 'EXPIRED') AS record_status
FROM product_versions LEFT JOIN early_keys USING (product_id, start_at)

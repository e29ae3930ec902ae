WITH records AS (
    SELECT DISTINCT record_id, product_id, landed_at, changed_at, tracked FROM product_rows
)
SELECT r.product_id,
       count(DISTINCT r.record_id) AS records,
       count(DISTINCT r.changed_at)
           FILTER (o.changed_at = r.changed_at AND o.tracked IS DISTINCT FROM r.tracked) AS clashes,
       count(DISTINCT r.record_id)
           FILTER (o.landed_at < r.landed_at AND o.changed_at > r.changed_at) AS late_records
FROM records r JOIN records o ON o.product_id = r.product_id
GROUP BY r.product_id
HAVING clashes > 0 OR late_records > 0

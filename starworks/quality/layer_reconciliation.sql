SELECT year, outcome, count(*) AS row_count, coalesce(sum(total_amount), 0) AS amount
FROM (
    SELECT year, total_amount,
           CASE WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'copy'
                WHEN order_id IS NULL OR product_id IS NULL THEN 'no_key'
                WHEN record_id < max(record_id) OVER (PARTITION BY order_id, product_id)
                    THEN 'superseded'
                ELSE 'loaded' END AS outcome
    FROM order_rows
)
GROUP BY ALL

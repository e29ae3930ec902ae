WITH batch AS (
    SELECT * FROM keyed_rows WHERE NOT is_early
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY record_id DESC) = 1
)
SELECT order_id, product_id, if(s.record_id IS NULL, 'insert', 'update') AS action, b.record_id,
       s.total_amount AS old_amount, b.total_amount AS new_amount
FROM batch b LEFT JOIN early_lines s USING (order_id, product_id)
WHERE s.record_id IS NULL
   OR s.record_id < b.record_id AND (
          s.customer_id IS DISTINCT FROM b.customer_id
          OR s.order_date IS DISTINCT FROM b.order_date
          OR s.quantity IS DISTINCT FROM b.quantity
          OR s.unit_price IS DISTINCT FROM b.unit_price
          OR s.total_amount IS DISTINCT FROM b.total_amount)

SELECT order_id, product_id,
       count(*) AS row_count,
       count(DISTINCT record_id) AS records,
       count(DISTINCT row(customer_id, order_date, quantity, unit_price, total_amount)) AS variants,
       CASE WHEN variants > 1 THEN 'conflict' WHEN records > 1 THEN 'resent' ELSE 'copy' END
           AS kind,
       max(record_id) AS last_record_id
FROM keyed_rows
GROUP BY order_id, product_id
HAVING count(*) > 1

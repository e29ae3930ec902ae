SELECT record_id, order_id, customer_id, product_id, order_date, quantity, total_amount,
       concat_ws(',',
           if(order_id IS NULL, 'order_id', NULL),
           if(customer_id IS NULL, 'customer_id', NULL),
           if(product_id IS NULL, 'product_id', NULL),
           if(order_day IS NULL, 'order_date', NULL),
           if(quantity IS NULL, 'quantity', NULL),
           if(total_amount IS NULL, 'total_amount', NULL)) AS failed_rules
FROM order_rows
WHERE failed_rules <> ''

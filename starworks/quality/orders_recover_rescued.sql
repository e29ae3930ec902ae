WITH texts AS (
    SELECT *,
           try_cast(_rescued_data AS JSON) AS rescued,
           if(quantity IS NULL AND json_type(rescued, '$.quantity') = 'VARCHAR',
              trim(rescued ->> '$.quantity', ' '), NULL) AS quantity_text,
           if(total_amount IS NULL AND json_type(rescued, '$.total_amount') = 'VARCHAR',
              trim(rescued ->> '$.total_amount', ' '), NULL) AS amount_text
    FROM raw_orders
),
numbers AS (
    SELECT *,
           if(regexp_full_match(quantity_text, '-?[0-9]{1,9}'),
              try_cast(quantity_text AS INTEGER), NULL) AS found_quantity,
           if(regexp_full_match(amount_text, '-?[0-9]{1,10}(\.[0-9]{1,2})?'),
              try_cast(amount_text AS DECIMAL(12, 2)), NULL) AS found_amount
    FROM texts
)
SELECT record_id, order_id, product_id,
       coalesce(quantity, found_quantity) AS quantity,
       coalesce(total_amount, found_amount) AS total_amount,
       (found_quantity IS NOT NULL)::INTEGER + (found_amount IS NOT NULL)::INTEGER AS recovered
FROM numbers

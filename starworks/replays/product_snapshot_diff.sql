WITH dumps AS (
    SELECT *, dense_rank() OVER (ORDER BY dump_date DESC) AS age FROM product_dumps
),
listed AS (
    SELECT * FROM dumps WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dump_date, product_id ORDER BY record_id DESC) = 1
),
compared AS (
    SELECT coalesce(o.product_id, n.product_id) AS product_id,
           CASE WHEN o.product_id IS NULL THEN 'insert'
                WHEN n.product_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           concat_ws(',',
               if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
               if(o.category IS DISTINCT FROM n.category, 'category', NULL),
               if(o.brand IS DISTINCT FROM n.brand, 'brand', NULL),
               if(o.price IS DISTINCT FROM n.price, 'price', NULL)) AS altered,
           o.price AS old_price,
           n.price AS new_price
    FROM (SELECT * FROM listed WHERE age = 2) o
    FULL JOIN (SELECT * FROM listed WHERE age = 1) n ON o.product_id = n.product_id
)
SELECT product_id, change, if(change = 'update', altered, NULL) AS changed_columns,
       old_price, new_price
FROM compared
WHERE change <> 'update' OR altered <> ''

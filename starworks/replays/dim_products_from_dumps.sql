WITH calendar AS (
    SELECT dump_date,
           row_number() OVER (ORDER BY dump_date) AS dump_no,
           lead(dump_date) OVER (ORDER BY dump_date) AS next_dump
    FROM (SELECT DISTINCT dump_date FROM product_dumps)
),
listed AS (
    SELECT * FROM product_dumps WHERE product_id IS NOT NULL AND product_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dump_date, product_id ORDER BY record_id DESC) = 1
),
islands AS (
    SELECT *,
           dump_no - row_number() OVER (
               PARTITION BY product_id, product_name, category, brand, price
               ORDER BY dump_no) AS island
    FROM listed JOIN calendar USING (dump_date)
),
runs AS (
    SELECT product_id, product_name, category, brand, price,
           min(dump_date) AS effective_date, last(next_dump ORDER BY dump_no) AS end_date
    FROM islands
    GROUP BY product_id, product_name, category, brand, price, island
)
SELECT r.*,
       CASE WHEN l.product_id IS NOT NULL THEN 'changed'
            WHEN r.end_date IS NOT NULL THEN 'removed' END AS end_reason
FROM runs r LEFT JOIN listed l ON l.product_id = r.product_id AND l.dump_date = r.end_date

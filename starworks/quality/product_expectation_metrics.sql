WITH counts AS (
    SELECT count(*) AS row_count,
           count(product_id) AS "rule 1",
           count(product_name) AS "rule 2",
           count(product_id) FILTER (product_name IS NOT NULL) AS "all"
    FROM raw_products
)
SELECT rule_name, passed, row_count - passed AS failed,
       (row_count - passed) / nullif(row_count, 0) AS failed_share
FROM counts UNPIVOT (passed FOR rule_name IN ("rule 1", "rule 2", "all"))

SELECT record_id, order_id, year, total_amount,
       dense_rank() OVER by_amount AS flag,
       rank() OVER by_amount AS rank_flag,
       row_number() OVER (
           PARTITION BY year ORDER BY total_amount DESC NULLS LAST, record_id) AS row_flag
FROM order_rows
WINDOW by_amount AS (PARTITION BY year ORDER BY total_amount DESC NULLS LAST)

SELECT year, order_id, sum(total_amount) AS order_total, count(*) AS line_count,
       (rank() OVER (PARTITION BY year ORDER BY sum(total_amount) DESC))::INTEGER AS order_rank
FROM dated_lines WHERE total_amount IS NOT NULL
GROUP BY year, order_id
QUALIFY order_rank <= 10

SELECT order_day AS order_date,
       count(*) AS line_count,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0) AS revenue
FROM dated_lines
GROUP BY order_day

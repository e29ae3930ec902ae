SELECT order_day + age::INTEGER AS day,
       count(DISTINCT customer_id) FILTER (age = 0) AS buyers,
       count(DISTINCT customer_id) AS buyers_30d,
       coalesce(sum(total_amount), 0) AS revenue_30d
FROM (SELECT order_day, customer_id, total_amount, unnest(range(30)) AS age FROM dated_lines)
GROUP BY ALL

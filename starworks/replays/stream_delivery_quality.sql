SELECT date_trunc('week', landed_at)::DATE AS week_start,
       count(*) AS row_count,
       count(*) FILTER (order_id IS NULL OR customer_id IS NULL OR product_id IS NULL)
           AS missing_keys,
       count(*) FILTER (order_day IS NULL) AS bad_dates,
       count(_rescued_data) AS rescued_rows,
       count(*) FILTER (landed_at::DATE - order_day > 7) AS late_rows,
       max(landed_at::DATE - order_day)::INTEGER AS max_delay
FROM order_rows
GROUP BY ALL

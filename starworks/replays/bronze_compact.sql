SELECT date_trunc('month', landed_at)::DATE AS landed_month,
       count(*) AS row_count,
       count(DISTINCT record_id) AS records,
       count(_rescued_data) AS rescued_rows,
       coalesce(sum(total_amount), 0) AS amount
FROM raw_orders
GROUP BY ALL

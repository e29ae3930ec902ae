WITH regions AS (
    SELECT state, min(region_name) AS region_name FROM raw_regions GROUP BY state
)
SELECT CASE grouping(year, region_name, state)
           WHEN 0 THEN 'state' WHEN 1 THEN 'region' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, region_name, state,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM dated_lines LEFT JOIN customers USING (customer_id) LEFT JOIN regions USING (state)
GROUP BY ROLLUP (year, region_name, state)
HAVING count(*) > 0

SELECT order_month AS month,
       CASE WHEN extended IS NULL OR billed IS NULL THEN 'incomplete'
            WHEN billed = extended THEN 'equal'
            WHEN billed < extended THEN 'under'
            ELSE 'over' END AS verdict,
       count(*) AS line_count,
       coalesce(sum(extended), 0) AS extended_amount,
       coalesce(sum(billed), 0) AS total_amount,
       coalesce(sum(billed - extended), 0) AS gap
FROM (
    SELECT order_month, total_amount AS billed, quantity * unit_price::DECIMAL(38, 2) AS extended
    FROM lines
)
GROUP BY ALL

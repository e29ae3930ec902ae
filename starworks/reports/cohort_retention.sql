WITH bought AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort
    FROM dated_lines WHERE customer_id IS NOT NULL
),
sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort
)
SELECT cohort,
       date_diff('month', cohort, order_month)::INTEGER AS age_months,
       count(DISTINCT customer_id) AS active,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(total_amount), 0) AS revenue
FROM bought JOIN sizes USING (cohort)
GROUP BY cohort, age_months, cohort_size

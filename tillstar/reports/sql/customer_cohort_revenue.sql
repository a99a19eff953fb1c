WITH cohorts AS (
    SELECT customer_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(amount) AS base_total,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM purchases JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month, cohort_size

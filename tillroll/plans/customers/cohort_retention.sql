-- uses: customer_months
WITH cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size
    FROM customer_months
    GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
    cohort_size,
    count(*) AS active_customers,
    sum(spend)::DOUBLE AS revenue,
    count(*) / cohort_size AS retention
FROM customer_months
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_start, cohort_size

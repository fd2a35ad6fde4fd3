-- uses: customer_months
WITH months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM customer_months
),
month_before AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM customer_months
),
states AS (FROM customer_months FULL JOIN month_before USING (customer_id, month_start))
SELECT
    month_start,
    count(*) FILTER (month_start = cohort_month) AS new_customers,
    count(spend) FILTER (was_active) AS retained_customers,
    count(*) FILTER (month_start > cohort_month AND was_active IS NULL) AS returned_customers,
    count(was_active) FILTER (spend IS NULL) AS lapsed_customers,
    coalesce(sum(spend) FILTER (month_start = cohort_month), 0)::DOUBLE AS new_revenue,
    coalesce(sum(spend) FILTER (month_start > cohort_month), 0)::DOUBLE AS repeat_revenue
FROM months
LEFT JOIN states USING (month_start)
GROUP BY month_start

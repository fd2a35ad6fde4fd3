-- What each customer spent in each month, with the month of their first purchase.
-- uses: clean_lines
SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
FROM (
    SELECT
        customer_id,
        date_trunc('month', invoice_date)::DATE AS month_start,
        sum(total_price) AS spend
    FROM clean_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
)

-- uses: clean_lines
WITH customers AS (
    SELECT list_sort(list(DISTINCT invoice_date::DATE)) AS dates
    FROM clean_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id
),
waits AS (
    SELECT
        date_trunc('quarter', dates[1])::DATE AS cohort_quarter,
        (coalesce(dates[2], max(dates[-1]) OVER ()) - dates[1])::INTEGER AS days,
        len(dates) > 1 AS came_back
    FROM customers
),
steps AS (
    SELECT
        step.cohort_quarter, step.days, count(*) AS waiting,
        count(*) FILTER (came_back AND waits.days = step.days) AS returned
    FROM (SELECT DISTINCT cohort_quarter, days FROM waits WHERE came_back) AS step
    JOIN waits ON waits.cohort_quarter = step.cohort_quarter AND waits.days >= step.days
    GROUP BY ALL
)
SELECT
    *,
    1 - list_product(
        list((waiting - returned) / waiting) OVER (PARTITION BY cohort_quarter ORDER BY days))
        AS returned_share
FROM steps

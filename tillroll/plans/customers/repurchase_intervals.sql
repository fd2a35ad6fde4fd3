-- uses: clean_lines
WITH gaps AS (
    SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS day FROM clean_lines)
    WHERE day IS NOT NULL
)
SELECT
    customer_id,
    count(*) AS purchase_days,
    avg(gap) AS mean_gap,
    median(gap) AS median_gap,
    max(gap) AS max_gap,
    ((SELECT max(day) FROM gaps) - max(day))::INTEGER AS recency,
    (SELECT max(day) FROM gaps) - max(day) > max(gap) AS overdue
FROM gaps
GROUP BY customer_id
HAVING count(*) >= 2

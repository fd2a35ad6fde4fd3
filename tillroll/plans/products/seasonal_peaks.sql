-- uses: clean_lines
WITH monthly AS (
    SELECT
        stock_code, date_trunc('month', invoice_date) AS month_start,
        count(DISTINCT invoice_no) AS sold
    FROM clean_lines
    WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
),
lifts AS (
    SELECT
        *,
        (sold / sum(sold) OVER (PARTITION BY stock_code))
            / (sum(sold) OVER (PARTITION BY month_start) / sum(sold) OVER ()) AS lift
    FROM monthly
)
SELECT
    stock_code, month(month_start)::INTEGER AS month, count(*) AS years,
    sum(sold)::BIGINT AS orders, min(lift) AS lowest_lift
FROM lifts
WHERE lift >= 1.5 AND sold >= 10
GROUP BY ALL
HAVING years > 1

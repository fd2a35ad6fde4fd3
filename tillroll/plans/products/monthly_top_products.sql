-- uses: clean_lines
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY revenue DESC)::INTEGER AS rank
    FROM (
        SELECT
            date_trunc('month', invoice_date)::DATE AS month_start,
            stock_code,
            sum(total_price)::DOUBLE AS revenue
        FROM clean_lines
        WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
        GROUP BY ALL
    )
)
SELECT ranked.*, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.stock_code = ranked.stock_code
    AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
WHERE ranked.rank <= 10

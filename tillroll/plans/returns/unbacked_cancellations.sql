-- uses: clean_lines, cancelled_lines
WITH moves AS (
    SELECT customer_id, stock_code, invoice_date, quantity AS bought, 0 AS cancelled
    FROM clean_lines
    UNION ALL
    SELECT customer_id, stock_code, invoice_date, 0, units
    FROM cancelled_lines
    WHERE invoice_date IS NOT NULL
),
balances AS (
    SELECT
        *,
        sum(cancelled - bought)
            OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date NULLS FIRST) AS excess
    FROM moves
    WHERE stock_code IS NOT NULL
)
SELECT
    customer_id, stock_code,
    sum(bought)::BIGINT AS units_bought,
    sum(cancelled)::BIGINT AS units_cancelled,
    max(excess)::BIGINT AS unbacked_units,
    min(invoice_date) FILTER (excess > 0) AS first_unbacked
FROM balances
GROUP BY ALL
HAVING unbacked_units > 0

-- uses: clean_lines, cancelled_lines
SELECT
    stock_code,
    coalesce(sum(quantity) FILTER (units IS NULL), 0)::BIGINT AS units_sold,
    coalesce(sum(units), 0)::BIGINT AS units_cancelled,
    count(DISTINCT customer_id) FILTER (units IS NOT NULL) AS cancelling_customers,
    units_cancelled / nullif(units_sold, 0) AS cancellation_rate
FROM (FROM clean_lines UNION ALL BY NAME FROM cancelled_lines)
WHERE stock_code IS NOT NULL
GROUP BY stock_code

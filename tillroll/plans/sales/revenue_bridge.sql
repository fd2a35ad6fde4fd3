-- uses: clean_lines
WITH sales AS (
    SELECT
        date_trunc('month', invoice_date)::DATE AS month_start, stock_code,
        sum(quantity) AS units, sum((total_price * 100)::HUGEINT) AS cents
    FROM clean_lines
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
),
year_before AS (
    SELECT
        (month_start + INTERVAL 1 YEAR)::DATE AS month_start, stock_code,
        units AS old_units, cents AS old_cents
    FROM sales
),
compared AS (
    SELECT *, (2 * old_cents * units + old_units) // (2 * old_units) AS at_old_price
    FROM sales
    FULL JOIN year_before USING (month_start, stock_code)
)
SELECT
    month_start,
    coalesce(sum(old_cents), 0) / 100 AS revenue_before,
    coalesce(sum(at_old_price - old_cents), 0) / 100 AS volume_effect,
    coalesce(sum(cents - at_old_price), 0) / 100 AS price_effect,
    coalesce(sum(cents) FILTER (old_cents IS NULL), 0) / 100 AS launched_effect,
    coalesce(-sum(old_cents) FILTER (cents IS NULL), 0) / 100 AS dropped_effect,
    coalesce(sum(cents), 0) / 100 AS revenue
FROM compared
WHERE month_start
    BETWEEN (SELECT min(month_start) FROM year_before) AND (SELECT max(month_start) FROM sales)
GROUP BY month_start

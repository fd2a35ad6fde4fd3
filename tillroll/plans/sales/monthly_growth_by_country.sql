-- uses: clean_lines
WITH sold AS (
    SELECT country, date_trunc('month', invoice_date) AS month_start, sum(total_price) AS revenue
    FROM clean_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT
        country,
        unnest((
            SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sold
        )) AS month_start,
        0 AS revenue
    FROM (SELECT DISTINCT country FROM sold)
),
filled AS (
    SELECT country, month_start::DATE AS month_start, sum(revenue) AS amount
    FROM (FROM sold UNION ALL FROM grid)
    GROUP BY ALL
)
SELECT
    country,
    month_start,
    amount::DOUBLE AS revenue,
    sum(amount) OVER (PARTITION BY country, year(month_start) ORDER BY month_start)::DOUBLE
        AS year_to_date,
    (amount - lag(amount) OVER months) / nullif(lag(amount) OVER months, 0) AS month_growth,
    (amount - lag(amount, 12) OVER months) / nullif(lag(amount, 12) OVER months, 0) AS year_growth
FROM filled
WINDOW months AS (PARTITION BY country ORDER BY month_start)

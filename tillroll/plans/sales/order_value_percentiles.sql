-- uses: clean_lines
WITH orders AS (
    SELECT country, sum(total_price)::DOUBLE AS value
    FROM clean_lines
    WHERE invoice_no IS NOT NULL
    GROUP BY country, invoice_no
),
countries AS (
    SELECT country, count(*) AS n, list(value ORDER BY value) AS sorted FROM orders GROUP BY country
)
SELECT
    country,
    n AS orders,
    sorted[(25 * n + 99) // 100] AS p25,
    sorted[(50 * n + 99) // 100] AS p50,
    sorted[(75 * n + 99) // 100] AS p75,
    sorted[(90 * n + 99) // 100] AS p90,
    sorted[(99 * n + 99) // 100] AS p99,
    sorted[n] AS max_value
FROM countries

-- uses: clean_lines
WITH daily AS (
    SELECT country, invoice_date::DATE AS sale_day, count(DISTINCT invoice_no) AS orders
    FROM clean_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT country, sale_day::DATE AS sale_day, 0 AS orders
    FROM (SELECT DISTINCT country FROM daily),
        (SELECT unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS sale_day
         FROM daily)
),
filled AS (
    SELECT country, sale_day, max(orders) AS orders
    FROM (FROM daily UNION ALL FROM calendar)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        median(orders) OVER weeks_before AS usual_orders,
        list(orders) OVER weeks_before AS earlier
    FROM filled
    WINDOW weeks_before AS (
        PARTITION BY country, isodow(sale_day) ORDER BY sale_day
        ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER weeks_before = 8
)
SELECT
    country, sale_day, orders, usual_orders,
    (sqrt(orders) - sqrt(usual_orders))
        / greatest(1.4826 * ((distances[4] + distances[5]) / 2), 0.5) AS deviation
FROM (
    SELECT *, list_sort([abs(sqrt(n) - sqrt(usual_orders)) FOR n IN earlier]) AS distances
    FROM compared
)
WHERE abs(deviation) >= 4 AND abs(orders - usual_orders) >= 0.5 * usual_orders

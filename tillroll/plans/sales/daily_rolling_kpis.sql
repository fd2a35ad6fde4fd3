-- uses: clean_lines
WITH sold AS (
    SELECT invoice_date::DATE AS day, customer_id, invoice_no, sum(total_price) AS amount
    FROM clean_lines
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_day FROM sold
)
SELECT
    sale_day,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM sold WHERE day = sale_day) AS revenue,
    (SELECT count(DISTINCT invoice_no) FROM sold WHERE day = sale_day) AS orders,
    (SELECT coalesce(sum(amount), 0)::DOUBLE FROM sold WHERE day BETWEEN sale_day - 6 AND sale_day)
        AS revenue_7d,
    (SELECT count(DISTINCT customer_id) FROM sold WHERE day BETWEEN sale_day - 29 AND sale_day)
        AS customers_30d
FROM days

-- uses: clean_lines
SELECT
    CASE grouping(country, year, month)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country_year' WHEN 3 THEN 'country'
        WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'total'
    END AS grain,
    country, year, month,
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT invoice_no) AS orders,
    count(DISTINCT customer_id) AS customers
FROM (
    SELECT *, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month
    FROM clean_lines
)
GROUP BY ROLLUP (country), ROLLUP (year, month)
HAVING count(*) > 0

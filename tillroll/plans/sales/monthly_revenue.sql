-- uses: clean_lines
SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT invoice_no) AS orders
FROM clean_lines
GROUP BY ALL

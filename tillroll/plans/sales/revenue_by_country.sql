-- uses: clean_lines
SELECT
    country,
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT invoice_no) AS orders,
    row_number() OVER (ORDER BY sum(total_price) DESC, country NULLS FIRST)::INTEGER AS pos
FROM clean_lines
GROUP BY country
QUALIFY pos <= 15

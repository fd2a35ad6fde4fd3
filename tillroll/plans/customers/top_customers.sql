-- uses: clean_lines
SELECT
    customer_id,
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT invoice_no) AS orders,
    ((sum(total_price) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_line,
    row_number() OVER (ORDER BY sum(total_price) DESC, customer_id)::INTEGER AS pos
FROM clean_lines
GROUP BY customer_id
QUALIFY pos <= 10

-- uses: clean_lines
WITH orders AS (SELECT sum(total_price) AS total FROM clean_lines GROUP BY invoice_no)
SELECT
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT invoice_no) AS orders,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT stock_code) AS products,
    ((sum(total_price) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_line,
    (SELECT ((sum(total) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 FROM orders)
        AS avg_order
FROM clean_lines

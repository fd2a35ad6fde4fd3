-- uses: clean_lines
SELECT
    invoice_no,
    min(invoice_date) AS order_date,
    count(*) AS line_count,
    count(DISTINCT stock_code) AS products,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DOUBLE AS order_total
FROM clean_lines
GROUP BY invoice_no

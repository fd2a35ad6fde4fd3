-- uses: merged_lines
SELECT
    customer_id,
    max(invoice_date) AS last_purchase,
    count(DISTINCT invoice_no) AS frequency,
    sum(total_price)::DOUBLE AS monetary
FROM merged_lines
GROUP BY customer_id

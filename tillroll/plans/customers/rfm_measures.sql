-- uses: clean_lines
SELECT
    customer_id,
    (max(max(invoice_date)) OVER ()::DATE - max(invoice_date)::DATE)::INTEGER AS recency,
    count(DISTINCT invoice_no) AS frequency,
    sum(total_price)::DOUBLE AS monetary
FROM clean_lines
GROUP BY customer_id

-- uses: merged_lines
SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT invoice_no) AS orders,
    CASE
        WHEN bool_and(origin = 'feed') THEN 'inserted'
        WHEN bool_or(origin = 'feed') THEN 'updated'
        ELSE 'unchanged'
    END AS row_status
FROM merged_lines
GROUP BY ALL

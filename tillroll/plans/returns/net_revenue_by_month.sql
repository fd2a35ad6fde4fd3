-- uses: clean_lines, cancelled_lines
SELECT
    year(invoice_date)::INTEGER AS year,
    month(invoice_date)::INTEGER AS month,
    coalesce(sum(total_price), 0)::DOUBLE AS gross_revenue,
    coalesce(sum(amount), 0)::DOUBLE AS cancelled_amount,
    sum(coalesce(total_price, -amount))::DOUBLE AS net_revenue
FROM (FROM clean_lines UNION ALL BY NAME FROM cancelled_lines)
GROUP BY ALL

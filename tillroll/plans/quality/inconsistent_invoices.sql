-- uses: parsed_lines
SELECT
    invoice_no,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT country) AS countries,
    count(DISTINCT invoice_date::DATE) AS days
FROM parsed_lines
WHERE origin = 'history' AND invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING customers > 1 OR countries > 1 OR days > 1

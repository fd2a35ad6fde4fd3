-- uses: accepted_lines
SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
    customer_id, country, count(*) AS copies,
    (sum(total_price) - min(total_price))::DOUBLE AS removed_amount
FROM accepted_lines
WHERE origin = 'history'
GROUP BY ALL
HAVING count(*) > 1

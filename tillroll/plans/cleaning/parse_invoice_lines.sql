-- uses: parsed_lines
SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
    customer_id, country, is_cancelled, total_price::DOUBLE AS total_price
FROM parsed_lines
WHERE origin = 'history'

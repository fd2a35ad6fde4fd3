-- uses: parsed_lines
SELECT DISTINCT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    abs(quantity::BIGINT) AS units, abs(total_price) AS amount
FROM parsed_lines
WHERE origin = 'history' AND is_cancelled AND customer_id IS NOT NULL AND description IS NOT NULL
    AND quantity <> 0 AND unit_price > 0

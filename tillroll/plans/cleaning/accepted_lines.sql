-- The lines that pass the batch filters, repeats included.
-- uses: parsed_lines
SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
    total_price, origin
FROM parsed_lines
WHERE NOT is_cancelled AND customer_id IS NOT NULL AND description IS NOT NULL
    AND quantity > 0 AND unit_price > 0

-- uses: parsed_lines
SELECT
    raw.invoice_no, raw.stock_code, raw.description, raw.quantity, raw.invoice_date,
    raw.unit_price, raw.customer_id, raw.country,
    CASE
        WHEN is_cancelled THEN 'cancelled'
        WHEN line.customer_id IS NULL THEN 'no_customer'
        WHEN line.description IS NULL THEN 'no_description'
        WHEN coalesce(line.quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN coalesce(line.unit_price, 0) <= 0 THEN 'bad_price'
    END AS reason
FROM parsed_lines AS line
WHERE origin = 'history' AND reason IS NOT NULL

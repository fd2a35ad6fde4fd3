-- uses: stream_counted_lines
SELECT
    chunk_id, invoice_no, stock_code, description, quantity,
    nullif(raw.invoice_date, '') AS invoice_date, unit_price::DOUBLE AS unit_price,
    customer_id, country, amount::DOUBLE AS amount
FROM stream_counted_lines

-- uses: clean_lines, median_prices
SELECT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
    customer_id, country, median::DOUBLE AS median_price
FROM clean_lines
JOIN median_prices USING (stock_code)
WHERE greatest(unit_price, median)::VARCHAR::DECIMAL(28, 10)
    > 5 * least(unit_price, median)::VARCHAR::DECIMAL(28, 10)

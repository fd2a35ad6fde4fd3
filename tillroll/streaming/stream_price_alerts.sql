-- uses: accepted_lines, median_prices
SELECT DISTINCT
    invoice_no, stock_code, description, quantity, invoice_date, unit_price::DOUBLE AS unit_price,
    customer_id, country, total_price::DOUBLE AS total_price, median::DOUBLE AS median_price
FROM accepted_lines
JOIN median_prices USING (stock_code)
WHERE origin = 'feed' AND greatest(unit_price, median)::VARCHAR::DECIMAL(28, 10)
    > 5 * least(unit_price, median)::VARCHAR::DECIMAL(28, 10)

-- uses: clean_lines, accepted_lines, rfm_segments
SELECT
    invoice_no, stock_code, description, quantity, invoice_date,
    unit_price::DOUBLE AS unit_price,
    if(lapsed, NULL, customer_id) AS customer_id,
    country,
    total_price::DOUBLE AS total_price,
    if(lapsed, NULL, segment) AS segment
FROM clean_lines
JOIN (
    SELECT
        customer_id,
        max(invoice_date::DATE) < (SELECT max(invoice_date::DATE) - 365 FROM clean_lines) AS lapsed
    FROM accepted_lines
    GROUP BY customer_id
) USING (customer_id)
JOIN rfm_segments USING (customer_id)

-- uses: clean_lines
SELECT
    stock_code,
    first(description ORDER BY lines DESC, description) AS description,
    count(DISTINCT description) AS spellings,
    min(invoice_date) AS first_sold,
    max(invoice_date) AS last_sold,
    first(unit_price::DOUBLE ORDER BY invoice_date DESC, unit_price DESC)
        FILTER (invoice_date IS NOT NULL) AS latest_price,
    sum(total_price)::DOUBLE AS revenue
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS lines FROM clean_lines)
WHERE stock_code IS NOT NULL
GROUP BY stock_code

-- uses: parsed_lines
WITH names AS (
    SELECT [
        'invoice_no', 'stock_code', 'description', 'quantity',
        'invoice_date', 'unit_price', 'customer_id', 'country'
    ]
),
cells AS (
    SELECT
        if(origin = 'history', 'invoice_lines', 'feed_lines') AS source,
        unnest((FROM names)) AS column_name,
        nullif(unnest([
            raw.invoice_no, raw.stock_code, raw.description, raw.quantity,
            raw.invoice_date, raw.unit_price, raw.customer_id, raw.country
        ]), '') AS value,
        unnest([
            false, false, false, quantity IS NULL,
            invoice_date IS NULL, unit_price IS NULL, false, false
        ]) AS parses_to_null
    FROM parsed_lines
),
expected AS (
    SELECT source, unnest((FROM names)) AS column_name
    FROM (VALUES ('invoice_lines'), ('feed_lines')) AS sources (source)
)
SELECT
    source,
    column_name,
    count(parses_to_null) AS row_count,
    count(parses_to_null) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
    max(length(value))::INTEGER AS max_length,
    count(value) FILTER (parses_to_null) AS unreadable_count
FROM expected
LEFT JOIN cells USING (source, column_name)
GROUP BY source, column_name

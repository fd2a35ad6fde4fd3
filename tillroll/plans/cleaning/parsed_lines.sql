-- Every line of the history and the feed, typed, beside its raw text.
WITH raw AS (
    SELECT 'history' AS origin, * FROM invoice_lines
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM feed_lines
),
typed AS (
    SELECT
        origin, chunk_id, arrived_at, raw,
        nullif(invoice_no, '') AS invoice_no,
        nullif(stock_code, '') AS stock_code,
        nullif(description, '') AS description,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *')
            THEN try_cast(quantity AS INTEGER) END AS quantity,
        CASE WHEN strftime(try_strptime(invoice_date, '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M')
                = invoice_date AND invoice_date NOT LIKE '%/0000 %' AND length(invoice_date) = 16
            THEN try_strptime(invoice_date, '%d/%m/%Y %H:%M') END AS invoice_date,
        CASE WHEN regexp_full_match(
                unit_price, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
                AND abs(try_cast(replace(unit_price, ',', '.') AS DOUBLE)) < 1e15
            THEN try_cast(replace(unit_price, ',', '.') AS DOUBLE) END AS unit_price,
        nullif(customer_id, '') AS customer_id,
        nullif(country, '') AS country
    FROM raw
)
SELECT
    *,
    coalesce(starts_with(invoice_no, 'C'), false) AS is_cancelled,
    quantity * unit_price::VARCHAR::DECIMAL(28, 10) AS amount,
    round(amount, 2) AS total_price
FROM typed

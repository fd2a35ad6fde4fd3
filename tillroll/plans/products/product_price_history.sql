-- uses: clean_lines
WITH daily AS (
    SELECT stock_code, invoice_date::DATE AS day, unit_price
    FROM clean_lines
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY stock_code, day, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY stock_code ORDER BY day)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY day) AS run
    FROM daily
)
SELECT
    stock_code,
    min(day) AS valid_from,
    lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
    unit_price::DOUBLE AS unit_price,
    count(*) AS selling_days
FROM runs
GROUP BY stock_code, runs.unit_price, run

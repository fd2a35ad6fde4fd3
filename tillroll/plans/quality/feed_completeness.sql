-- uses: parsed_lines
WITH new_lines AS (
    SELECT greatest(min(arrived_at)::DATE - invoice_date::DATE, 0)::INTEGER AS delay, total_price
    FROM parsed_lines
    WHERE NOT is_cancelled AND customer_id IS NOT NULL AND description IS NOT NULL
        AND quantity > 0 AND unit_price > 0 AND invoice_date IS NOT NULL
    GROUP BY
        invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
        country, total_price
    HAVING bool_and(origin = 'feed')
),
delays AS (
    SELECT delay, count(*) AS line_count, sum(total_price) AS amount FROM new_lines GROUP BY delay
)
SELECT
    delay, line_count, amount::DOUBLE AS revenue,
    (sum(amount) OVER (ORDER BY delay))::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE
        AS cumulative_share
FROM delays

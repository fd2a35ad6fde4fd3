-- uses: stream_counted_lines
SELECT
    stock_code,
    description,
    round(sum(amount), 2)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS quantity,
    row_number() OVER (
        ORDER BY round(sum(amount), 2) DESC, stock_code NULLS FIRST, description NULLS FIRST
    )::INTEGER AS pos
FROM stream_counted_lines
GROUP BY stock_code, description
QUALIFY pos <= 10

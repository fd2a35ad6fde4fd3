-- uses: clean_lines
SELECT
    stock_code,
    description,
    sum(total_price)::DOUBLE AS revenue,
    sum(quantity)::BIGINT AS quantity,
    row_number() OVER (
        ORDER BY sum(total_price) DESC, stock_code NULLS FIRST, description
    )::INTEGER AS pos
FROM clean_lines
GROUP BY stock_code, description
QUALIFY pos <= 10

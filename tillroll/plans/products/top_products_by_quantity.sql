-- uses: clean_lines
SELECT
    stock_code,
    description,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DOUBLE AS revenue,
    row_number() OVER (
        ORDER BY sum(quantity) DESC, stock_code NULLS FIRST, description
    )::INTEGER AS pos
FROM clean_lines
GROUP BY stock_code, description
QUALIFY pos <= 10

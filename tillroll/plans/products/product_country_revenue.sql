-- uses: clean_lines
SELECT country, stock_code, description, sum(total_price)::DOUBLE AS revenue
FROM clean_lines
GROUP BY ALL

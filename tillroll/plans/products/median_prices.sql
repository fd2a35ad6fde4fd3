-- uses: clean_lines
SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median
FROM clean_lines
GROUP BY stock_code
HAVING count(*) >= 10

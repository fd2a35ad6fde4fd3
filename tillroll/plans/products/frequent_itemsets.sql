-- uses: clean_lines
WITH RECURSIVE entries AS (
    SELECT DISTINCT invoice_no, stock_code
    FROM clean_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM entries),
found (stock_codes, invoice_no) AS (
    SELECT DISTINCT []::VARCHAR[], invoice_no FROM entries
    UNION ALL
    SELECT list_append(stock_codes, stock_code), invoice_no
    FROM found
    JOIN entries USING (invoice_no)
    WHERE stock_code > coalesce(stock_codes[-1], '')
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code)
        >= (SELECT greatest(5, (n + 199) // 200) FROM total)
)
SELECT
    stock_codes,
    len(stock_codes)::INTEGER AS set_size,
    count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM found
WHERE len(stock_codes) > 0
GROUP BY stock_codes

-- uses: clean_lines
WITH entries AS (
    SELECT invoice_no, stock_code, count(*) OVER (PARTITION BY stock_code) AS held
    FROM clean_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY invoice_no, stock_code
)
SELECT
    a.stock_code AS code_a,
    b.stock_code AS code_b,
    count(*) AS baskets,
    a.held AS baskets_a,
    b.held AS baskets_b,
    count(*) / a.held AS confidence_ab,
    count(*) / b.held AS confidence_ba,
    count(*) * (SELECT count(DISTINCT invoice_no) FROM entries) / (a.held * b.held) AS lift
FROM entries AS a
JOIN entries AS b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.held, b.held
HAVING count(*) >= 5

-- uses: clean_lines
WITH ranked AS (
    SELECT
        stock_code,
        sum(total_price) AS amount,
        row_number() OVER best_first AS pos,
        sum(sum(total_price)) OVER best_first AS running,
        sum(sum(total_price)) OVER () AS total
    FROM clean_lines
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
    WINDOW best_first AS (ORDER BY sum(total_price) DESC, stock_code)
)
SELECT
    stock_code,
    amount::DOUBLE AS revenue,
    pos,
    running / nullif(total, 0) AS cumulative_share,
    CASE
        WHEN (running - amount) * 100 < total * 80 THEN 'A'
        WHEN (running - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked

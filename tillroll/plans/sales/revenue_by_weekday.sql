-- uses: clean_lines
SELECT *, row_number() OVER (ORDER BY revenue DESC, weekday NULLS FIRST)::INTEGER AS pos
FROM (
    SELECT dayname(invoice_date) AS weekday, sum(total_price)::DOUBLE AS revenue
    FROM clean_lines
    GROUP BY ALL
)

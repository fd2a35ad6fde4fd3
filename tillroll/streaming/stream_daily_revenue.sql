-- uses: stream_counted_lines
SELECT
    invoice_date::DATE AS sale_day,
    country,
    round(sum(amount), 2)::DOUBLE AS revenue,
    count(*) AS transactions
FROM stream_counted_lines
GROUP BY ALL

-- uses: clean_lines, rfm_segments
SELECT
    segment,
    stock_code,
    description,
    sum(total_price)::DOUBLE AS revenue,
    count(DISTINCT customer_id) AS customers,
    rank() OVER (PARTITION BY segment ORDER BY sum(total_price) DESC)::INTEGER AS rank
FROM clean_lines
JOIN rfm_segments USING (customer_id)
GROUP BY segment, stock_code, description
QUALIFY rank <= 5

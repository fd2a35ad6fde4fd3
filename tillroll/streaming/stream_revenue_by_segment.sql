-- uses: stream_counted_lines, rfm_segments
SELECT
    if(customer_id IS NULL, 'Guest', coalesce(segment, 'Unsegmented')) AS segment,
    round(sum(amount), 2)::DOUBLE AS revenue,
    count(*) AS transactions
FROM stream_counted_lines
LEFT JOIN rfm_segments USING (customer_id)
GROUP BY ALL

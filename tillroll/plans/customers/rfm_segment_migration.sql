-- uses: merged_lines, rfm_segments, segment_rules
WITH scored AS (
    SELECT
        customer_id,
        sum(if(origin = 'feed', total_price, 0)) AS added,
        ntile(4) OVER (ORDER BY max(invoice_date)::DATE NULLS LAST, customer_id) AS r_score,
        ntile(4) OVER (ORDER BY count(DISTINCT invoice_no), customer_id) AS f_score,
        ntile(4) OVER (ORDER BY sum(total_price), customer_id) AS m_score
    FROM merged_lines
    GROUP BY customer_id
)
SELECT
    earlier.segment AS segment_before,
    segment_rules.segment AS segment_after,
    count(*) AS customers,
    sum(added)::DOUBLE AS added_revenue
FROM scored
JOIN segment_rules USING (r_score, f_score, m_score)
LEFT JOIN rfm_segments AS earlier USING (customer_id)
GROUP BY ALL

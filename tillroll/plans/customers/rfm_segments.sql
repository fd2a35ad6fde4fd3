-- uses: rfm_measures, segment_rules
SELECT *
FROM (
    SELECT
        *,
        ntile(4) OVER (ORDER BY recency DESC NULLS LAST, customer_id)::INTEGER AS r_score,
        ntile(4) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_score,
        ntile(4) OVER (ORDER BY monetary, customer_id)::INTEGER AS m_score
    FROM rfm_measures
)
JOIN segment_rules USING (r_score, f_score, m_score)

-- uses: clean_lines, rfm_measures, segment_rules
WITH homes AS (
    SELECT customer_id, country
    FROM clean_lines
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(total_price) DESC, country NULLS FIRST
    ) = 1
),
scored AS (
    SELECT
        *,
        ntile(4) OVER (home ORDER BY recency DESC NULLS LAST, customer_id)::INTEGER AS r_score,
        ntile(4) OVER (home ORDER BY frequency, customer_id)::INTEGER AS f_score,
        ntile(4) OVER (home ORDER BY monetary, customer_id)::INTEGER AS m_score
    FROM homes
    JOIN rfm_measures USING (customer_id)
    WINDOW home AS (PARTITION BY country)
)
SELECT scored.*, segment FROM scored JOIN segment_rules USING (r_score, f_score, m_score)

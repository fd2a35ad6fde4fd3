-- uses: clean_lines
WITH customers AS (
    SELECT
        sum(total_price) AS spend,
        ntile(10) OVER (ORDER BY sum(total_price) DESC, customer_id)::INTEGER AS decile
    FROM clean_lines
    GROUP BY customer_id
)
SELECT
    decile,
    count(*) AS customers,
    sum(spend)::DOUBLE AS revenue,
    min(spend)::DOUBLE AS min_spend,
    max(spend)::DOUBLE AS max_spend,
    sum(sum(spend)) OVER (ORDER BY decile) / nullif(sum(sum(spend)) OVER (), 0) AS cumulative_share
FROM customers
GROUP BY decile

-- uses: clean_lines
WITH customers AS (
    SELECT
        customer_id, count(*) AS line_count, sum(total_price) AS revenue,
        regexp_extract(customer_id, '[0-9]+')::HUGEINT::VARCHAR AS canonical_id
    FROM clean_lines
    WHERE regexp_full_match(customer_id, ' *[0-9]+([.,]0+)? *')
    GROUP BY customer_id
)
SELECT
    customer_id, line_count, revenue::DOUBLE AS revenue, canonical_id,
    count(*) OVER number AS spellings, (sum(revenue) OVER number)::DOUBLE AS merged_revenue
FROM customers
WINDOW number AS (PARTITION BY canonical_id)
QUALIFY spellings > 1

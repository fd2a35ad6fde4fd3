-- uses: clean_lines, product_pair_affinity
WITH RECURSIVE codes AS (
    SELECT stock_code, sum(total_price) AS revenue
    FROM clean_lines
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT unnest([code_a, code_b]) AS one, unnest([code_b, code_a]) AS other
    FROM product_pair_affinity
    WHERE confidence_ab >= 0.2 AND confidence_ba >= 0.2 AND lift >= 2
),
reaches (stock_code, other) AS (
    SELECT stock_code, stock_code FROM codes
    UNION
    SELECT stock_code, links.other FROM reaches JOIN links ON links.one = reaches.other
)
SELECT
    stock_code,
    group_code,
    count(*) OVER (PARTITION BY group_code) AS group_size,
    sum(revenue) OVER (PARTITION BY group_code)::DOUBLE AS group_revenue
FROM (SELECT stock_code, min(other) AS group_code FROM reaches GROUP BY stock_code)
JOIN codes USING (stock_code)

-- uses: clean_lines
WITH RECURSIVE names AS (
    SELECT stock_code, lower(trim(description, ' ')) AS name, sum(total_price) AS revenue
    FROM clean_lines
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
),
reaches (stock_code, other) AS (
    SELECT stock_code, stock_code FROM names
    UNION
    SELECT reaches.stock_code, linked.stock_code
    FROM reaches
    JOIN names ON names.stock_code = reaches.other AND names.name <> ''
    JOIN names AS linked ON linked.name = names.name
)
SELECT
    stock_code,
    group_code,
    count(*) OVER (PARTITION BY group_code) AS group_size,
    sum(revenue) OVER (PARTITION BY group_code)::DOUBLE AS group_revenue
FROM (SELECT stock_code, min(other) AS group_code FROM reaches GROUP BY stock_code)
JOIN (SELECT stock_code, sum(revenue) AS revenue FROM names GROUP BY stock_code) USING (stock_code)

-- uses: clean_lines
WITH purchases AS (
    SELECT country, stock_code, count(DISTINCT customer_id) AS buyers
    FROM clean_lines
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
),
lifts AS (
    SELECT
        *,
        (buyers / sum(buyers) OVER (PARTITION BY stock_code))
            / (sum(buyers) OVER (PARTITION BY country) / sum(buyers) OVER ()) AS lift
    FROM purchases
)
SELECT *, (rank() OVER (PARTITION BY country ORDER BY lift DESC))::INTEGER AS rank
FROM lifts
WHERE buyers >= 5 AND lift > 1
QUALIFY rank <= 5

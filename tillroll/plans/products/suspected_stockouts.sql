-- uses: clean_lines
WITH daily AS (
    SELECT stock_code, invoice_date::DATE AS day, count(*) AS lines, sum(total_price) AS revenue
    FROM clean_lines
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
),
clocked AS (
    SELECT
        *,
        sum(lines) OVER (ORDER BY day) AS closing,
        closing - sum(lines) OVER (PARTITION BY day) AS opening
    FROM daily
),
pauses AS (
    SELECT
        stock_code, day AS last_sold, lead(day) OVER recent AS sold_again,
        lead(opening) OVER recent - closing AS trade,
        sum(lines) OVER recent / (closing - lag(closing, 20) OVER recent) AS share,
        (sum(revenue) OVER recent)::DOUBLE / sum(lines) OVER recent AS line_value,
        min(day) OVER code AS first_day, max(day) OVER code AS last_day,
        count(*) OVER code AS selling_days
    FROM clocked
    WINDOW code AS (PARTITION BY stock_code),
        recent AS (PARTITION BY stock_code ORDER BY day ROWS 19 PRECEDING)
),
suspects AS (
    FROM pauses
    WHERE pow(1 + share * trade / 20, -20) * selling_days <= 0.001 AND sold_again - last_sold <= 364
),
other_years AS (
    SELECT stock_code, last_sold, sum(coalesce(lines, 0)) / sum(shop_lines) AS seasonal_share
    FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day FROM suspects)
    LEFT JOIN daily USING (stock_code, day)
    LEFT JOIN (SELECT day, sum(lines) AS shop_lines FROM daily GROUP BY day) USING (day)
    WHERE day NOT BETWEEN last_sold AND sold_again
        AND ((day - last_sold) % 364 + 364) % 364 BETWEEN 1 AND sold_again - last_sold - 1
    GROUP BY stock_code, last_sold, sold_again
    HAVING 2 * count(*) >= sold_again - last_sold - 1
)
SELECT
    stock_code, last_sold, sold_again, least(share, seasonal_share) * trade AS missed_lines,
    missed_lines * line_value AS missed_revenue
FROM suspects
LEFT JOIN other_years USING (stock_code, last_sold)
WHERE (seasonal_share IS NOT NULL OR sold_again - last_sold <= 42)
    AND pow(1 + missed_lines / 20, -20) * selling_days <= 0.001

-- uses: monthly_revenue, top_products_by_revenue, revenue_by_country, rfm_segment_summary
SELECT
    'monthly_revenue' AS chart,
    row_number() OVER (ORDER BY year NULLS FIRST, month)::INTEGER AS pos,
    printf('%04d-%02d', year, month) AS label,
    revenue AS amount
FROM monthly_revenue
UNION ALL
SELECT 'top_products', row_number() OVER (ORDER BY pos DESC)::INTEGER, description, revenue
FROM top_products_by_revenue
UNION ALL
SELECT 'revenue_by_country', row_number() OVER (ORDER BY pos DESC)::INTEGER, country, revenue
FROM revenue_by_country
WHERE pos <= 10
UNION ALL
SELECT 'rfm_segments', pos, segment, customers FROM rfm_segment_summary

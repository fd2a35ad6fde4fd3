-- uses: product_country_revenue
SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC)::INTEGER AS rank
FROM product_country_revenue
QUALIFY rank <= 5

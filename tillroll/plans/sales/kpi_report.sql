-- uses: clean_lines, global_kpis, order_totals
WITH cents AS (
    SELECT
        (sum(total_price) * 100)::HUGEINT AS total,
        (SELECT count(*) FROM order_totals) AS all_orders
    FROM clean_lines
),
amounts AS (SELECT [total, (2 * total + all_orders) // (2 * all_orders)] AS cents FROM cents),
pounds AS (
    SELECT [format('£{:,}.{:02d}', amount // 100, amount % 100) FOR amount IN cents] AS shown
    FROM amounts
)
SELECT
    unnest([1, 2, 3, 4, 5]) AS pos,
    unnest(['revenue', 'orders', 'customers', 'products', 'avg_order']) AS metric,
    unnest([
        (SELECT shown[1] FROM pounds),
        format('{:,}', orders),
        format('{:,}', customers),
        format('{:,}', products),
        (SELECT shown[2] FROM pounds)
    ]) AS display
FROM global_kpis

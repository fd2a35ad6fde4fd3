-- uses: parsed_lines
SELECT
    date_trunc('hour', arrived_at) AS arrival_hour,
    count(*) AS line_count,
    count(*) - count(country) FILTER (quantity > 0 AND unit_price > 0) AS rejected_lines,
    count(*) - count(invoice_date) AS undated_lines,
    count(*) FILTER (invoice_date::DATE < arrived_at::DATE) AS late_lines,
    count(*) FILTER (invoice_date::DATE > arrived_at::DATE) AS early_lines,
    max(arrived_at::DATE - invoice_date::DATE)::INTEGER AS max_delay
FROM parsed_lines
WHERE origin = 'feed'
GROUP BY ALL

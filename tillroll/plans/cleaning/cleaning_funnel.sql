-- uses: parsed_lines, accepted_lines, clean_lines
SELECT
    count(*) AS raw_lines,
    count(*) FILTER (NOT is_cancelled) AS not_cancelled,
    count(*) FILTER (NOT is_cancelled AND customer_id IS NOT NULL AND description IS NOT NULL)
        AS with_required,
    (SELECT count(*) FROM accepted_lines WHERE origin = 'history') AS positive_lines,
    (SELECT count(*) FROM clean_lines) AS clean_lines,
    (SELECT count(*) FROM clean_lines WHERE invoice_date IS NULL) AS clean_undated
FROM parsed_lines
WHERE origin = 'history'

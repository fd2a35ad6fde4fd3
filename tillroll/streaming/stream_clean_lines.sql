-- uses: accepted_lines
SELECT DISTINCT
    * EXCLUDE (origin)
    REPLACE (unit_price::DOUBLE AS unit_price, total_price::DOUBLE AS total_price)
FROM accepted_lines
WHERE origin = 'feed'

-- uses: parsed_lines
SELECT * FROM parsed_lines
WHERE origin = 'feed' AND country IS NOT NULL AND quantity > 0 AND unit_price > 0

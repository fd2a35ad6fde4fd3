-- uses: rfm_segments
SELECT
    segment,
    count(*) AS customers,
    (2 * sum(round(monetary * 100)::HUGEINT) + count(*)) // (2 * count(*)) / 100 AS avg_monetary,
    row_number() OVER (ORDER BY count(*) DESC, segment)::INTEGER AS pos
FROM rfm_segments
GROUP BY segment

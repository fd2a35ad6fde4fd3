-- The segment of each of the 64 combinations of scores.
SELECT
    (code // 16 + 1)::INTEGER AS r_score,
    (code // 4 % 4 + 1)::INTEGER AS f_score,
    (code % 4 + 1)::INTEGER AS m_score,
    r_score + f_score + m_score AS rfm_score,
    CASE
        WHEN rfm_score >= 10 THEN 'Champions'
        WHEN f_score >= 3 AND m_score >= 3 AND r_score <= 2 THEN 'Clients a risque'
        WHEN rfm_score <= 5 THEN 'Clients perdus'
        ELSE 'Clients reguliers'
    END AS segment
FROM range(64) AS combinations (code)

-- The history and the feed cleaned together, with the table that had each line first.
-- uses: accepted_lines
SELECT * EXCLUDE (origin), if(bool_or(origin = 'history'), 'history', 'feed') AS origin
FROM accepted_lines
GROUP BY ALL

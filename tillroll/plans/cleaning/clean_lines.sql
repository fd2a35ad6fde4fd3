-- uses: accepted_lines
SELECT DISTINCT * EXCLUDE (origin) FROM accepted_lines WHERE origin = 'history'

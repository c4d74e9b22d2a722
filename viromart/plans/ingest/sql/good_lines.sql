-- The accepted lines that are not bad, whatever else their run holds.
-- uses: checked_lines
FROM checked_lines WHERE NOT is_bad

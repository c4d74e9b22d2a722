-- The accepted lines of runs without a bad line.
-- uses: checked_lines
FROM checked_lines QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id)

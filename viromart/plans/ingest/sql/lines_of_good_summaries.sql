-- The summary lines of runs without a bad one.
-- uses: checked_lines
FROM checked_lines
WHERE table_name = 'raw_votu_summary'
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id)

-- The manifest, summary and accepted coverage lines of runs without a bad one.
-- uses: checked_lines
FROM checked_lines
WHERE table_name <> 'raw_genes'
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id)

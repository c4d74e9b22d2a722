-- The summary and accepted gene lines of runs without a bad one.
-- uses: checked_lines
FROM checked_lines
WHERE table_name IN ('raw_votu_summary', 'raw_genes')
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id)

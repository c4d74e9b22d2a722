-- Each loaded sample with the cohort of its last line.
-- uses: loaded_lines
SELECT cell['sample_name'] AS sample_name,
       arg_max(cell['cohort_type'], (run_id, line_no)) AS cohort_type
FROM loaded_lines
WHERE table_name = 'raw_manifest'
GROUP BY ALL

-- uses: checked_lines
SELECT run_id, count(*) AS lines_read, count(*) - count(is_bad) AS lines_dropped,
       count(*) FILTER (is_bad) AS bad_lines, bad_lines = 0 AS would_commit,
       ['samples', 'votus', 'metrics', 'genes'][min(list_position(
           ['raw_manifest', 'raw_votu_summary', 'raw_coverage', 'raw_genes'], table_name
       )) FILTER (is_bad)] AS failing_phase
FROM (SELECT DISTINCT table_name, run_id, file_sample, line_no FROM delivered_cells)
LEFT JOIN checked_lines USING (table_name, run_id, file_sample, line_no)
GROUP BY run_id

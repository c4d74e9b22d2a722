-- Each loaded contig with the values of its first line and the updatable values of its last.
-- uses: loaded_lines
SELECT contig_id, first_line, last_run, earliest,
       latest['checkv_quality'] AS checkv_quality,
       latest['completeness']::DECIMAL(6, 2) AS completeness,
       latest['virus_score']::DECIMAL(5, 4) AS virus_score,
       latest['predicted_taxonomy'] AS predicted_taxonomy
FROM (
    SELECT cell['contig_id'] AS contig_id, min((run_id, line_no)) AS first_line,
           max(run_id) AS last_run,
           arg_min(cell, (run_id, line_no)) AS earliest, arg_max(cell, (run_id, line_no)) AS latest
    FROM loaded_lines
    WHERE table_name = 'raw_votu_summary'
    GROUP BY ALL
)

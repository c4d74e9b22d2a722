-- uses: file_cells as delivered_cells, present_cells
FROM (
    SELECT run_id, file_sample AS sample_name, line_no AS record_no, column_name, content
    FROM present_cells c
    WHERE table_name = 'raw_coverage' AND EXISTS (
        FROM present_cells m
        WHERE m.column_name = 'sample_name' AND m.run_id = c.run_id AND m.content = c.file_sample)
) PIVOT (max(content) FOR column_name IN (
    contig_id, mean_depth, trimmed_mean_depth, covered_bases, covered_fraction, coverage_variance,
    contig_length, raw_read_count, reads_per_base, rpkm, tpm
))

-- Each loaded pair of sample and contig, as its lines alone would leave it.
-- uses: loaded_lines
SELECT sample_name, contig_id,
       latest['mean_depth']::DECIMAL(12, 4) AS mean_depth,
       earliest['trimmed_mean_depth']::DECIMAL(12, 4) AS trimmed_mean_depth,
       earliest['covered_bases']::INT AS covered_bases,
       latest['covered_fraction']::DECIMAL(7, 6) AS covered_fraction,
       earliest['coverage_variance']::DECIMAL(12, 4) AS coverage_variance,
       earliest['contig_length']::INT AS contig_length,
       latest['raw_read_count']::INT AS raw_read_count,
       earliest['reads_per_base']::DECIMAL(12, 8) AS reads_per_base,
       latest['rpkm']::DECIMAL(12, 4) AS rpkm,
       earliest['tpm']::DECIMAL(14, 4) AS tpm,
       lines_applied, last_run, latest
FROM (
    SELECT left(file_sample, 100) AS sample_name, cell['contig_id'] AS contig_id,
           count(*) AS lines_applied, max(run_id) AS last_run,
           arg_min(cell, (run_id, line_no)) AS earliest, arg_max(cell, (run_id, line_no)) AS latest
    FROM loaded_lines
    WHERE table_name = 'raw_coverage'
    GROUP BY ALL
)

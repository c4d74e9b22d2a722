-- uses: load_dry_run, loaded_lines
WITH totals AS (
    SELECT run_id,
           count(DISTINCT cell['sample_name']) AS samples,
           count(DISTINCT cell['contig_id']) FILTER (table_name = 'raw_votu_summary') AS votus,
           count(*) FILTER (table_name = 'raw_coverage') AS metrics,
           count(*) FILTER (table_name = 'raw_genes') AS genes
    FROM load_dry_run LEFT JOIN loaded_lines USING (run_id)
    WHERE would_commit
    GROUP BY ALL
)
SELECT run_id, measure, '' AS sample_name, row_count
FROM totals UNPIVOT (row_count FOR measure IN (samples, votus, metrics, genes))
UNION ALL
SELECT run_id,
       if(EXISTS (FROM raw_coverage c WHERE c.run_id = m.run_id AND c.sample_name = m.sample_name),
          'sample_metrics', 'missing_file'),
       sample_name,
       (SELECT count(*) FROM loaded_lines l
        WHERE l.run_id = m.run_id AND l.file_sample = m.sample_name)
FROM (SELECT DISTINCT run_id, sample_name FROM raw_manifest SEMI JOIN totals USING (run_id)) m

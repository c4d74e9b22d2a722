-- uses: named_facts, delivered_samples, delivered_contigs, delivered_facts
WITH compared(table_name, was_stored, differs) AS (
    SELECT 'dim_samples', sample_id IS NOT NULL,
           d.cohort_type IS NOT NULL
               AND (s.cohort_type, s.read_accession)
                   IS DISTINCT FROM (d.cohort_type, a.read_accession)
    FROM dim_samples s
    FULL JOIN delivered_samples d USING (sample_name)
    LEFT JOIN accession_map a USING (sample_name)
    UNION ALL
    SELECT 'dim_quality_benchmarks', quality_id IS NOT NULL,
           last_run IS NOT NULL AND (q.checkv_quality, q.completeness)
               IS DISTINCT FROM (d.checkv_quality, d.completeness)
    FROM dim_quality_benchmarks q FULL JOIN delivered_contigs d USING (contig_id)
    UNION ALL
    SELECT 'dim_viral_taxonomy', votu_id IS NOT NULL,
           last_run IS NOT NULL AND (t.virus_score, t.predicted_taxonomy)
               IS DISTINCT FROM (d.virus_score, d.predicted_taxonomy)
    FROM dim_viral_taxonomy t FULL JOIN delivered_contigs d USING (contig_id)
    UNION ALL
    SELECT 'fact_votu_metrics', metric_id IS NOT NULL,
           last_run IS NOT NULL AND (f.mean_depth, f.rpkm, f.raw_read_count, f.covered_fraction)
               IS DISTINCT FROM (d.mean_depth, d.rpkm, d.raw_read_count, d.covered_fraction)
    FROM named_facts f FULL JOIN delivered_facts d USING (sample_name, contig_id)
    UNION ALL
    SELECT 'dim_gene_annotations', true, false FROM dim_gene_annotations
    UNION ALL
    SELECT 'dim_gene_annotations', false, false FROM loaded_lines WHERE table_name = 'raw_genes'
    UNION ALL
    SELECT unnest(['dim_samples', 'dim_quality_benchmarks', 'dim_viral_taxonomy',
                   'dim_gene_annotations', 'fact_votu_metrics']), NULL, NULL
)
SELECT table_name,
       count(*) FILTER (was_stored) AS rows_before,
       count(*) FILTER (NOT was_stored) AS rows_inserted,
       count(*) FILTER (was_stored AND differs) AS rows_changed,
       count(was_stored) AS rows_after
FROM compared
GROUP BY ALL

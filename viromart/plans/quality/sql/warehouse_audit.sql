-- uses: named_facts
SELECT 'taxonomy_without_quality' AS rule_name, votu_id AS row_id, contig_id
FROM dim_viral_taxonomy ANTI JOIN dim_quality_benchmarks USING (contig_id)
UNION ALL
SELECT 'quality_without_taxonomy', quality_id, contig_id
FROM dim_quality_benchmarks ANTI JOIN dim_viral_taxonomy USING (contig_id)
UNION ALL
SELECT 'fact_quality_mismatch', metric_id, f.contig_id
FROM named_facts f JOIN dim_quality_benchmarks q USING (quality_id)
WHERE f.contig_id <> q.contig_id
UNION ALL
SELECT 'fact_length_mismatch', metric_id, f.contig_id
FROM named_facts f JOIN dim_quality_benchmarks USING (quality_id)
WHERE contig_length <> virus_length_bp
UNION ALL
SELECT 'negative_rpkm', metric_id, contig_id FROM named_facts WHERE rpkm < 0
UNION ALL
SELECT 'gene_count_mismatch', quality_id, contig_id
FROM dim_quality_benchmarks JOIN dim_gene_annotations USING (contig_id)
GROUP BY ALL
HAVING count(DISTINCT viral_gene_id) <> max(gene_count)
UNION ALL
SELECT 'gene_out_of_bounds', gene_id, contig_id
FROM dim_gene_annotations LEFT JOIN dim_quality_benchmarks USING (contig_id)
WHERE gene_start < 1 OR gene_start > gene_end OR gene_end > virus_length_bp

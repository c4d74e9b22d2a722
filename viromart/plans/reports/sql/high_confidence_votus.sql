SELECT votu_id, contig_id, cluster_members, virus_score, predicted_taxonomy, genome_type,
       n_hallmarks, checkv_quality, completeness, virus_length_bp, provirus, gene_count,
       viral_genes, host_genes
FROM dim_viral_taxonomy
JOIN dim_quality_benchmarks USING (contig_id)
WHERE checkv_quality IN ('Complete', 'High-quality', 'Medium-quality')

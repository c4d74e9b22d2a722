-- uses: missing_tokens, file_cells
FROM (
    SELECT run_id, line_no AS record_no, column_name,
           if(cell_text IN (FROM missing_tokens), NULL, cell_text) AS content
    FROM file_cells
    WHERE table_name = 'raw_votu_summary'
) PIVOT (max(content) FOR column_name IN (
    contig_id, cluster_members, representative_sample, virus_length_bp, provirus, gene_count,
    viral_genes, host_genes, checkv_quality, miuvig_quality, completeness, completeness_method,
    kmer_freq, provirus_coordinates, virus_score, genetic_code, n_hallmarks, marker_enrichment,
    predicted_taxonomy, genome_type, host_type
))

-- Every delivered column: its header, and the limits of the stored column that it feeds. `size` is
-- the length of text or the precision of a decimal. A number with 0 `places` is a 32-bit integer.
SELECT *,
       table_name = 'raw_genes'
           OR header IN ('Cohort', 'miuvig_quality', 'Genome type', 'Host type') AS is_optional,
       CASE table_name
           WHEN 'raw_coverage' THEN column_name <> 'contig_id'
           WHEN 'raw_genes' THEN false
           ELSE column_name IN ('sample_name', 'contig_id', 'virus_length_bp') END AS is_required
FROM (VALUES
    ('raw_manifest', 'sample_name', 'Sample', 100, NULL, NULL),
    ('raw_manifest', 'cohort_type', 'Cohort', 50, NULL, NULL),
    ('raw_votu_summary', 'contig_id', 'Representative_Sequence', 255, NULL, NULL),
    ('raw_votu_summary', 'cluster_members', 'Sequences', NULL, NULL, NULL),
    ('raw_votu_summary', 'representative_sample', 'Sample', 100, NULL, NULL),
    ('raw_votu_summary', 'virus_length_bp', 'virus_length', NULL, 0, NULL),
    ('raw_votu_summary', 'provirus', 'provirus', NULL, NULL, 'no'),
    ('raw_votu_summary', 'gene_count', 'gene_count', NULL, 0, '0'),
    ('raw_votu_summary', 'viral_genes', 'viral_genes', NULL, 0, '0'),
    ('raw_votu_summary', 'host_genes', 'host_genes', NULL, 0, '0'),
    ('raw_votu_summary', 'checkv_quality', 'checkv_quality', 50, NULL, 'Not-determined'),
    ('raw_votu_summary', 'miuvig_quality', 'miuvig_quality', 50, NULL, NULL),
    ('raw_votu_summary', 'completeness', 'completeness', 6, 2, '0'),
    ('raw_votu_summary', 'completeness_method', 'completeness_method', 80, NULL, NULL),
    ('raw_votu_summary', 'kmer_freq', 'kmer_freq', 5, 2, NULL),
    ('raw_votu_summary', 'provirus_coordinates', 'coordinates', 50, NULL, NULL),
    ('raw_votu_summary', 'virus_score', 'virus_score', 5, 4, '0'),
    ('raw_votu_summary', 'genetic_code', 'genetic_code', NULL, 0, '11'),
    ('raw_votu_summary', 'n_hallmarks', 'n_hallmarks', NULL, 0, '0'),
    ('raw_votu_summary', 'marker_enrichment', 'marker_enrichment', 7, 4, NULL),
    ('raw_votu_summary', 'predicted_taxonomy', 'taxonomy', 512, NULL, 'Unclassified'),
    ('raw_votu_summary', 'genome_type', 'Genome type', 20, NULL, 'Unknown'),
    ('raw_votu_summary', 'host_type', 'Host type', 20, NULL, 'Unknown'),
    ('raw_coverage', 'contig_id', 'Contig', 255, NULL, NULL),
    ('raw_coverage', 'mean_depth', 'Mean', 12, 4, NULL),
    ('raw_coverage', 'trimmed_mean_depth', 'Trimmed Mean', 12, 4, NULL),
    ('raw_coverage', 'covered_bases', 'Covered Bases', NULL, 0, NULL),
    ('raw_coverage', 'covered_fraction', 'Covered Fraction', 7, 6, NULL),
    ('raw_coverage', 'coverage_variance', 'Variance', 12, 4, NULL),
    ('raw_coverage', 'contig_length', 'Length', NULL, 0, NULL),
    ('raw_coverage', 'raw_read_count', 'Read Count', NULL, 0, NULL),
    ('raw_coverage', 'reads_per_base', 'Reads per base', 12, 8, NULL),
    ('raw_coverage', 'rpkm', 'RPKM', 12, 4, NULL),
    ('raw_coverage', 'tpm', 'TPM', 14, 4, NULL),
    ('raw_genes', 'viral_gene_id', 'Viral_gene_ID', 255, NULL, NULL),
    ('raw_genes', 'contig_id', 'Contig_name', 255, NULL, NULL),
    ('raw_genes', 'gene_number', 'Gene_number', NULL, 0, NULL),
    ('raw_genes', 'gene_start', 'start', NULL, 0, NULL),
    ('raw_genes', 'gene_end', 'end', NULL, 0, NULL),
    ('raw_genes', 'gene_length', 'length', NULL, 0, NULL),
    ('raw_genes', 'strand', 'strand', NULL, 0, NULL),
    ('raw_genes', 'genomad_annotation', 'GENOMAD_Annotation', NULL, NULL, 'Unknown'),
    ('raw_genes', 'genomad_accession', 'GENOMAD_Annotation_accessions', 100, NULL, NULL),
    ('raw_genes', 'genomad_score', 'GENOMAD_Score', 10, 3, NULL),
    ('raw_genes', 'genomad_evalue', 'GENOMAD_evalue', NULL, NULL, NULL),
    ('raw_genes', 'gc_content', 'GENOMAD_gc_content', 5, 3, NULL),
    ('raw_genes', 'rbs_motif', 'GENOMAD_rbs_motif', 30, NULL, NULL),
    ('raw_genes', 'genomad_marker', 'GENOMAD_marker', 100, NULL, NULL),
    ('raw_genes', 'virus_hallmark', 'GENOMAD_virus_hallmark', 50, NULL, NULL),
    ('raw_genes', 'amr_annotation', 'GENOMAD_Annotation_amr', 255, NULL, NULL)
) AS rules(table_name, column_name, header, size, places, stand_in)

-- uses: lines_of_good_summaries as loaded_lines, delivered_contigs
WITH numbered AS (
    SELECT d.*, serial
    FROM delivered_contigs d
    JOIN (
        SELECT (run_id, line_no) AS first_line,
               row_number() OVER (ORDER BY run_id, line_no) AS serial
        FROM raw_votu_summary
    ) USING (first_line)
), quality AS (
    FROM dim_quality_benchmarks
    UNION ALL
    SELECT (SELECT coalesce(max(quality_id), 0) FROM dim_quality_benchmarks) + serial,
           contig_id, checkv_quality, earliest['miuvig_quality'], completeness,
           earliest['completeness_method'], earliest['virus_length_bp']::INT,
           regexp_full_match(earliest['provirus'], '[\s\pZ]*[yY][eE][sS][\s\pZ]*'),
           earliest['provirus_coordinates'],
           earliest['gene_count']::INT, earliest['viral_genes']::INT, earliest['host_genes']::INT,
           earliest['kmer_freq']::DECIMAL(5, 2)
    FROM numbered ANTI JOIN dim_quality_benchmarks USING (contig_id)
), taxonomy AS (
    FROM dim_viral_taxonomy
    UNION ALL
    SELECT (SELECT coalesce(max(votu_id), 0) FROM dim_viral_taxonomy) + serial,
           contig_id, earliest['cluster_members'], earliest['representative_sample'], virus_score,
           earliest['genetic_code']::INT, earliest['n_hallmarks']::INT,
           earliest['marker_enrichment']::DECIMAL(7, 4), predicted_taxonomy,
           earliest['genome_type'], earliest['host_type'], NULL
    FROM numbered ANTI JOIN dim_viral_taxonomy USING (contig_id)
)
SELECT contig_id, quality_id, votu_id,
       q.* EXCLUDE (contig_id, quality_id) REPLACE (
           coalesce(d.checkv_quality, q.checkv_quality) AS checkv_quality,
           coalesce(d.completeness, q.completeness) AS completeness),
       t.* EXCLUDE (contig_id, votu_id) REPLACE (
           coalesce(d.virus_score, t.virus_score) AS virus_score,
           coalesce(d.predicted_taxonomy, t.predicted_taxonomy) AS predicted_taxonomy)
FROM quality q
FULL JOIN taxonomy t USING (contig_id)
LEFT JOIN delivered_contigs d USING (contig_id)

WITH totals AS (
    SELECT contig_id, count(*) AS total_genes FROM dim_gene_annotations GROUP BY ALL
), hallmarks AS (
    SELECT contig_id, count(*) AS genes,
           string_agg(DISTINCT genomad_annotation, '; ' ORDER BY genomad_annotation) AS functions
    FROM dim_gene_annotations
    WHERE virus_hallmark = 'Virus_hallmark'
    GROUP BY ALL
)
SELECT contig_id, predicted_taxonomy, checkv_quality, completeness, total_genes,
       coalesce(genes, 0) AS hallmark_genes, functions AS hallmark_functions
FROM totals
JOIN dim_viral_taxonomy USING (contig_id)
JOIN dim_quality_benchmarks USING (contig_id)
LEFT JOIN hallmarks USING (contig_id)

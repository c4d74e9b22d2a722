SELECT contig_id, viral_gene_id, gene_id, genomad_annotation,
       count(*) OVER copies AS copies, variants > 1 AS conflicting
FROM dim_gene_annotations
JOIN (
    SELECT contig_id, viral_gene_id, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (gene_id) FROM dim_gene_annotations)
    GROUP BY ALL
) USING (contig_id, viral_gene_id)
WINDOW copies AS (PARTITION BY contig_id, viral_gene_id)
QUALIFY gene_id = max(gene_id) OVER copies

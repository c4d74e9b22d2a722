WITH kept AS (
    FROM dim_gene_annotations
    QUALIFY gene_id = max(gene_id) OVER (PARTITION BY contig_id, gene_number)
        AND genomad_annotation NOT IN ('Unknown', 'NA', '')
)
SELECT least(l.genomad_annotation, r.genomad_annotation) AS function_a,
       greatest(l.genomad_annotation, r.genomad_annotation) AS function_b,
       count(*) AS pair_count, count(DISTINCT l.contig_id) AS votu_count,
       count(*) FILTER (l.strand = r.strand) AS same_strand_count
FROM kept l
JOIN kept r ON l.contig_id = r.contig_id AND l.gene_number::BIGINT + 1 = r.gene_number
GROUP BY ALL
HAVING votu_count >= 2

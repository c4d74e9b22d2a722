-- uses: known_genes
SELECT genomad_annotation, sum(genes)::BIGINT AS gene_count, count(*) AS votu_count,
       max(flagged) AS is_hallmark
FROM (
    SELECT genomad_annotation, contig_id, count(*) AS genes,
           max(virus_hallmark = 'Virus_hallmark') AS flagged
    FROM known_genes
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY gene_count DESC, genomad_annotation
LIMIT 25

WITH markers AS (
    SELECT *, count(*) OVER (PARTITION BY contig_id) AS size
    FROM (SELECT DISTINCT contig_id, genomad_marker FROM dim_gene_annotations)
    WHERE genomad_marker IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.contig_id AS contig_a, b.contig_id AS contig_b, count(*) AS shared_markers,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM markers a
JOIN markers b ON a.genomad_marker = b.genomad_marker AND a.contig_id < b.contig_id
GROUP BY ALL
HAVING jaccard >= 0.5

-- uses: delete_restrict
WITH contigs AS (
    SELECT contig_id, count(gene_id) AS genes,
           contig_id IN (SELECT target_key FROM delete_restrict
                         WHERE target_kind = 'votu' AND outcome = 'deleted') AS deleted
    FROM dim_viral_taxonomy LEFT JOIN dim_gene_annotations USING (contig_id)
    GROUP BY contig_id
)
SELECT contig_id, deleted, if(deleted, genes, 0) AS genes_deleted,
       if(deleted, 0, genes) AS genes_left,
       contig_id IN (SELECT contig_id FROM dim_quality_benchmarks) AS has_quality_row
FROM contigs

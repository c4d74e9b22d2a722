-- uses: labelled_maxima, high_confidence_votus
SELECT contig_id, checkv_quality, rpkm_nd, rpkm_nt, enrichment_pattern,
       CASE WHEN rpkm_nd > 0 AND rpkm_nt > 0 THEN log2(rpkm_nd / rpkm_nt) END AS log2_fold_change,
       (SELECT count(*) FROM dim_gene_annotations g
        WHERE g.contig_id = m.contig_id AND virus_hallmark = 'Virus_hallmark') AS hallmark_genes
FROM labelled_maxima m
JOIN high_confidence_votus USING (contig_id)

-- uses: detections, known_genes
SELECT cohort_type, genomad_annotation,
       count(DISTINCT votu_id) AS votu_count, count(DISTINCT sample_id) AS sample_count,
       sum(rpkm)::DECIMAL(28, 4) AS total_rpkm,
       sum(rpkm) / (SELECT count(*) FROM dim_samples s WHERE s.cohort_type = d.cohort_type)
           AS mean_rpkm
FROM detections d
JOIN (SELECT DISTINCT contig_id, viral_gene_id, genomad_annotation FROM known_genes)
    USING (contig_id)
GROUP BY cohort_type, genomad_annotation

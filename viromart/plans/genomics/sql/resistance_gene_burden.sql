-- uses: detections
SELECT sample_name, amr_annotation, cohort_type, count(*) AS votu_count,
       sum(rpkm)::DECIMAL(22, 4) AS total_rpkm, sum(rpkm) / max(sample_rpkm) AS rpkm_share
FROM detections
JOIN (SELECT DISTINCT contig_id, amr_annotation FROM dim_gene_annotations) USING (contig_id)
WHERE amr_annotation <> ''
GROUP BY ALL

-- uses: detections
SELECT sample_name, contig_id, cohort_type,
       dense_rank() OVER (PARTITION BY sample_id ORDER BY rpkm DESC) AS abundance_rank,
       rpkm, rpkm / sample_rpkm AS rpkm_share
FROM detections
QUALIFY abundance_rank <= 10

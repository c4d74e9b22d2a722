-- uses: detections
SELECT cohort_type,
       dense_rank() OVER (PARTITION BY cohort_type ORDER BY rpkm DESC) AS abundance_rank,
       d.contig_id, checkv_quality, completeness, virus_length_bp, rpkm, raw_read_count,
       round(100 * covered_fraction, 1)::DECIMAL(7, 1) AS coverage_pct,
       predicted_taxonomy
FROM detections d
JOIN dim_quality_benchmarks USING (quality_id)
QUALIFY abundance_rank <= 10

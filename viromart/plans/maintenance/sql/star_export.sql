SELECT metric_id, sample_name, cohort_type, study_accession, t.contig_id, predicted_taxonomy,
       host_type, checkv_quality, completeness, provirus, raw_read_count, rpkm, tpm,
       round(100 * covered_fraction, 1)::DECIMAL(7, 1) AS coverage_pct
FROM fact_votu_metrics
JOIN dim_samples USING (sample_id)
JOIN dim_viral_taxonomy t USING (votu_id)
JOIN dim_quality_benchmarks USING (quality_id)

-- The highest RPKM and coverage per cohort, for each contig and quality that facts pair up.
-- uses: facts_with_quality
SELECT contig_id, checkv_quality, virus_length_bp, provirus, predicted_taxonomy,
       coalesce(max(if(cohort_type = 'ND', rpkm, NULL)), 0)::DECIMAL(12, 4) AS rpkm_nd,
       coalesce(max(if(cohort_type = 'NT', rpkm, NULL)), 0)::DECIMAL(12, 4) AS rpkm_nt,
       coalesce(max(if(cohort_type = 'ND', covered_pct, NULL)), 0)::DECIMAL(7, 1)
           AS coverage_pct_nd,
       coalesce(max(if(cohort_type = 'NT', covered_pct, NULL)), 0)::DECIMAL(7, 1) AS coverage_pct_nt
FROM (SELECT *, round(100 * covered_fraction, 1) AS covered_pct FROM facts_with_quality)
GROUP BY ALL

-- Each vOTU's highest RPKM per cohort.
-- uses: named_facts
SELECT contig_id,
       count(*) AS facts_seen,
       coalesce(max(if(cohort_type = 'ND', rpkm, NULL)), 0)::DECIMAL(12, 4) AS rpkm_nd,
       coalesce(max(if(cohort_type = 'NT', rpkm, NULL)), 0)::DECIMAL(12, 4) AS rpkm_nt
FROM named_facts
GROUP BY ALL

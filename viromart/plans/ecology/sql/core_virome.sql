-- uses: detections
WITH memberships AS (
    SELECT 'all' AS group_scope, '' AS study_accession, cohort_type, sample_id FROM dim_samples
    UNION ALL
    SELECT 'study', study_accession, cohort_type, sample_id FROM dim_samples
    WHERE study_accession IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY group_scope, study_accession, cohort_type)
               AS group_samples
    FROM memberships
)
SELECT group_scope, g.study_accession, g.cohort_type, contig_id, group_samples,
       count(*) AS carriers,
       count(*) / max(group_samples) AS prevalence, avg(rpkm) AS mean_rpkm
FROM sized g JOIN detections USING (sample_id)
GROUP BY ALL
HAVING 2 * carriers >= group_samples

-- uses: detections
SELECT s.study_accession, s.cohort_type, count(DISTINCT sample_id) AS sample_count,
       count(DISTINCT votu_id) AS observed_votus,
       count(DISTINCT votu_id) FILTER (seen = 1) AS uniques,
       count(DISTINCT votu_id) FILTER (seen = 2) AS duplicates,
       observed_votus + (sample_count - 1) / sample_count
           * uniques * (uniques - 1) / (2 * duplicates + 2) AS estimated_votus
FROM dim_samples s
LEFT JOIN (
    SELECT sample_id, votu_id,
           count(*) OVER (PARTITION BY study_accession, cohort_type, votu_id) AS seen
    FROM detections
) USING (sample_id)
GROUP BY s.study_accession, s.cohort_type

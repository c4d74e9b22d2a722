-- uses: detections
WITH ordered AS (
    SELECT sample_id, sample_name, cohort_type,
           row_number() OVER (PARTITION BY cohort_type ORDER BY created_at NULLS LAST, sample_id)
               AS sample_no
    FROM dim_samples
), discoveries AS (
    SELECT cohort_type, votu_id, min(sample_no) AS sample_no
    FROM detections JOIN ordered USING (sample_id, cohort_type)
    GROUP BY ALL
)
SELECT sample_name, cohort_type, sample_no, count(votu_id) AS new_votus,
       (sum(count(votu_id)) OVER (PARTITION BY cohort_type ORDER BY sample_no))::BIGINT
           AS total_votus
FROM ordered
LEFT JOIN discoveries USING (cohort_type, sample_no)
GROUP BY sample_name, cohort_type, sample_no

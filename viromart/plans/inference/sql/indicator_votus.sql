-- uses: detections
SELECT contig_id, cohort_type, mean / sum(mean) OVER votu AS specificity, fidelity,
       mean / sum(mean) OVER votu * fidelity AS indicator_value
FROM (
    SELECT contig_id, cohort_type, sum(rpkm) / samples AS mean, count(*) / samples AS fidelity
    FROM detections
    JOIN (SELECT cohort_type, count(*) AS samples FROM dim_samples GROUP BY ALL) USING (cohort_type)
    GROUP BY contig_id, cohort_type, samples
)
WINDOW votu AS (PARTITION BY contig_id)
QUALIFY row_number() OVER (votu ORDER BY mean * fidelity DESC, cohort_type DESC) = 1

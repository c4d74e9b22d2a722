-- uses: named_facts
WITH grid AS (
    SELECT DISTINCT cohort_type, (step * 0.05)::DECIMAL(3, 2) AS min_coverage
    FROM dim_samples, range(21) AS steps(step)
)
SELECT g.cohort_type, min_coverage, count(metric_id) AS fact_count,
       count(DISTINCT votu_id) AS votu_count, count(DISTINCT sample_id) AS sample_count,
       coalesce(sum(raw_read_count), 0)::BIGINT AS total_reads
FROM grid g
LEFT JOIN named_facts f
    ON f.cohort_type = g.cohort_type AND covered_fraction >= min_coverage AND rpkm > 0
GROUP BY ALL

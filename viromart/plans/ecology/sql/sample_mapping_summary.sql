-- uses: detections
SELECT s.sample_name, s.cohort_type, count(f.metric_id) AS fact_count,
       count(d.metric_id) AS detections,
       coalesce(sum(f.raw_read_count), 0)::BIGINT AS total_reads,
       median(d.mean_depth::DOUBLE) AS median_depth,
       sum(if(checkv_quality IN ('Complete', 'High-quality', 'Medium-quality'), f.raw_read_count,
           0))
           / nullif(total_reads, 0) AS high_confidence_share,
       sum(if(provirus, f.raw_read_count, 0)) / nullif(total_reads, 0) AS provirus_share
FROM dim_samples s
LEFT JOIN fact_votu_metrics f USING (sample_id)
LEFT JOIN dim_quality_benchmarks USING (quality_id)
LEFT JOIN detections d ON d.metric_id = f.metric_id
GROUP BY s.sample_name, s.cohort_type

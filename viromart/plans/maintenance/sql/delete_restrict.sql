WITH targets(target_kind, target_key, facts) AS (
    SELECT 'sample', sample_name, count(metric_id)
    FROM dim_samples LEFT JOIN fact_votu_metrics USING (sample_id) GROUP BY ALL
    UNION ALL
    SELECT 'votu', contig_id, count(metric_id)
    FROM dim_viral_taxonomy LEFT JOIN fact_votu_metrics USING (votu_id) GROUP BY ALL
    UNION ALL
    SELECT 'quality', contig_id, count(metric_id)
    FROM dim_quality_benchmarks LEFT JOIN fact_votu_metrics USING (quality_id) GROUP BY ALL
)
SELECT DISTINCT target_kind, target_key,
       CASE WHEN facts IS NULL THEN 'not_found' WHEN facts > 0 THEN 'refused' ELSE 'deleted' END
           AS outcome,
       coalesce(facts, 0) AS blocking_facts
FROM delete_requests
LEFT JOIN targets USING (target_kind, target_key)
WHERE target_kind IN ('sample', 'votu', 'quality') AND target_key IS NOT NULL

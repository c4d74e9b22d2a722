WITH grouped AS (
    SELECT group_level,
           if(group_level LIKE 'tier%', checkv_quality, 'ALL') AS checkv_quality,
           if(group_level LIKE '%type', coalesce(genome_type, 'Unknown'), 'ALL') AS genome_type,
           virus_length_bp, provirus, completeness
    FROM dim_viral_taxonomy
    JOIN dim_quality_benchmarks USING (contig_id),
    unnest(['tier_and_type', 'tier', 'type', 'total']) AS levels(group_level)
), ranked AS (
    SELECT *, 2 * sum(virus_length_bp) OVER (whole ORDER BY virus_length_bp DESC)
              >= sum(virus_length_bp) OVER whole AS holds_half
    FROM grouped
    WINDOW whole AS (PARTITION BY group_level, checkv_quality, genome_type)
)
SELECT group_level, checkv_quality, genome_type,
       count(*) AS votu_count, count(*) FILTER (provirus) AS proviruses,
       sum(virus_length_bp)::BIGINT AS total_bp,
       max(virus_length_bp) FILTER (holds_half) AS n50_bp,
       avg(completeness) AS mean_completeness
FROM ranked
GROUP BY ALL

-- uses: detections
SELECT cohort_type, taxon_rank,
       coalesce(nullif(string_split(predicted_taxonomy, ';')[place + 1], ''), 'Unclassified')
           AS taxon,
       count(DISTINCT votu_id) AS votu_count, count(DISTINCT sample_id) AS sample_count,
       sum(rpkm)::DECIMAL(22, 4) AS total_rpkm,
       sum(rpkm) / sum(sum(rpkm)) OVER (PARTITION BY cohort_type, taxon_rank) AS rpkm_share
FROM detections,
     unnest(['realm', 'kingdom', 'phylum', 'class', 'order', 'family'])
         WITH ORDINALITY AS ranks(taxon_rank, place)
GROUP BY cohort_type, taxon_rank, taxon

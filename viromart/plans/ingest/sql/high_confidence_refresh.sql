-- uses: high_confidence_votus, load_votu_dimensions
WITH refreshed AS (
    FROM load_votu_dimensions
    WHERE votu_id IS NOT NULL AND checkv_quality IN ('Complete', 'High-quality', 'Medium-quality')
)
SELECT contig_id,
       CASE WHEN o.votu_id IS NULL THEN 'added'
            WHEN n.votu_id IS NULL THEN 'removed'
            ELSE 'updated' END AS change_kind,
       o.checkv_quality AS old_quality, n.checkv_quality AS new_quality,
       o.completeness AS old_completeness, n.completeness AS new_completeness
FROM high_confidence_votus o
FULL JOIN refreshed n USING (contig_id)
WHERE (o.checkv_quality, o.completeness, o.virus_score, o.predicted_taxonomy)
    IS DISTINCT FROM (n.checkv_quality, n.completeness, n.virus_score, n.predicted_taxonomy)

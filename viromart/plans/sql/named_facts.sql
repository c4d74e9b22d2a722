-- Every fact with its sample and the name and lineage of its vOTU.
SELECT f.*, s.* EXCLUDE (sample_id), t.contig_id, t.predicted_taxonomy
FROM fact_votu_metrics f
JOIN dim_samples s USING (sample_id)
JOIN dim_viral_taxonomy t USING (votu_id)

-- The facts that a load into an empty warehouse leaves, with their cohort, lineage and quality.
-- uses: delivered_samples, delivered_contigs, delivered_facts
SELECT contig_id, cohort_type, rpkm, covered_fraction, predicted_taxonomy, checkv_quality,
       earliest['virus_length_bp']::INT AS virus_length_bp,
       regexp_full_match(earliest['provirus'], '[\s\pZ]*[yY][eE][sS][\s\pZ]*') AS provirus
FROM delivered_facts
JOIN delivered_samples USING (sample_name)
JOIN delivered_contigs USING (contig_id)

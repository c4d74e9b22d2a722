-- Every fact with the quality row that it points to.
-- uses: named_facts
SELECT f.*, checkv_quality, virus_length_bp, provirus
FROM named_facts f
JOIN dim_quality_benchmarks USING (quality_id)

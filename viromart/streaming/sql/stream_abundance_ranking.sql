-- uses: good_lines as loaded_lines, delivered_samples, delivered_facts
SELECT sample_name, contig_id, cohort_type,
       dense_rank() OVER (PARTITION BY cohort_type ORDER BY rpkm DESC) AS abundance_rank, rpkm
FROM delivered_facts
JOIN delivered_samples USING (sample_name)
WHERE covered_fraction >= 0.75 AND rpkm > 0
QUALIFY abundance_rank <= 10

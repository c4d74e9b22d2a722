-- uses: good_lines as loaded_lines, delivered_contigs, high_confidence_votus
SELECT contig_id, checkv_quality, completeness, virus_score, predicted_taxonomy, last_run
FROM delivered_contigs
WHERE checkv_quality IN ('Complete', 'High-quality', 'Medium-quality')
UNION ALL
SELECT contig_id, checkv_quality, completeness, virus_score, predicted_taxonomy, NULL
FROM high_confidence_votus ANTI JOIN delivered_contigs USING (contig_id)

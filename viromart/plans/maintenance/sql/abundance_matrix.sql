-- uses: detections
SELECT row_index, column_index, contig_id, sample_name, rpkm
FROM detections
JOIN (SELECT votu_id, row_number() OVER (ORDER BY contig_id) AS row_index FROM dim_viral_taxonomy)
    USING (votu_id)
JOIN (SELECT sample_id, row_number() OVER (ORDER BY sample_name) AS column_index FROM dim_samples)
    USING (sample_id)

-- Holds for documents without repeated keys, of which DuckDB takes the first and not the last.
SELECT votu_id, contig_id, virus_score, predicted_taxonomy
FROM dim_viral_taxonomy
WHERE json_extract(raw_genomad_annotations, '$.topology')::VARCHAR = '"DTR"'
  AND json_extract(raw_genomad_annotations, '$.classification.calibrated')::VARCHAR = 'true'
  AND list_contains(json_extract(raw_genomad_annotations, '$.flags[*]'), '"reviewed"'::JSON)

-- Holds for documents without repeated keys, of which DuckDB takes the first and not the last.
SELECT contig_id, virus_score, genome_type, host_type, predicted_taxonomy,
       json_extract_string(raw_genomad_annotations, '$.topology') AS topology,
       json_extract_string(raw_genomad_annotations, '$.classification.fdr')::DOUBLE AS fdr
FROM dim_viral_taxonomy
WHERE raw_genomad_annotations IS NOT NULL

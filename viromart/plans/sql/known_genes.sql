-- The gene rows that have a known function.
SELECT * FROM dim_gene_annotations WHERE genomad_annotation NOT IN ('Unknown', 'NA', '')

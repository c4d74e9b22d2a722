WITH counted(table_name, row_count, filled) AS (
    SELECT 'dim_samples', (SELECT count(*) FROM dim_samples), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM dim_samples) c
    UNION ALL
    SELECT 'dim_quality_benchmarks', (SELECT count(*) FROM dim_quality_benchmarks), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM dim_quality_benchmarks) c
    UNION ALL
    SELECT 'dim_viral_taxonomy', (SELECT count(*) FROM dim_viral_taxonomy), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM dim_viral_taxonomy) c
    UNION ALL
    SELECT 'dim_gene_annotations', (SELECT count(*) FROM dim_gene_annotations), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM dim_gene_annotations) c
    UNION ALL
    SELECT 'fact_votu_metrics', (SELECT count(*) FROM fact_votu_metrics), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM fact_votu_metrics) c
)
SELECT table_name, column_name, column_position::INT AS column_position, row_count,
       row_count - (filled ->> column_name)::BIGINT AS null_count
FROM counted, unnest(json_keys(filled)) WITH ORDINALITY AS names(column_name, column_position)

-- uses: load_all
SELECT table_name, rows_after AS rows_after_first,
       rows_after + if(table_name = 'dim_gene_annotations', rows_inserted, 0) AS rows_after_second,
       0::BIGINT AS rows_changed
FROM load_all

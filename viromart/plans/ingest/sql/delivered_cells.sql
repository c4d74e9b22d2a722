-- One row for every cell of the four landing tables, as written.
SELECT 'raw_manifest' AS table_name, run_id, '' AS file_sample, line_no, column_name, cell_text
FROM raw_manifest UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (sample_name, cohort_type))
UNION ALL
SELECT 'raw_votu_summary', run_id, '', line_no, column_name, cell_text
FROM raw_votu_summary UNPIVOT INCLUDE NULLS (
    cell_text FOR column_name IN (COLUMNS(* EXCLUDE (run_id, line_no, received_at))))
UNION ALL
SELECT 'raw_coverage', run_id, sample_name, line_no, column_name, cell_text
FROM raw_coverage UNPIVOT INCLUDE NULLS (
    cell_text FOR column_name
    IN (COLUMNS(* EXCLUDE (run_id, sample_name, line_no, produced_at, received_at))))
UNION ALL
SELECT 'raw_genes', run_id, '', line_no, column_name, cell_text
FROM raw_genes UNPIVOT INCLUDE NULLS (
    cell_text FOR column_name IN (COLUMNS(* EXCLUDE (run_id, line_no, received_at))))

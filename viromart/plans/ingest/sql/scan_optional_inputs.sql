-- uses: missing_tokens, file_cells
WITH expected(run_id, file_path, wanted) AS (
    SELECT run_id,
           unnest(['metadata.txt', '03_CLUSTERING/quality_summary.tsv',
                   '06_FUNCTIONAL_ANNOTATION/gene_annotation.tsv']),
           true
    FROM raw_file_lines
    UNION
    SELECT run_id, format('04_READ_MAPPING/{0}/{0}_CoverM.tsv', cell_text), true
    FROM file_cells
    WHERE column_name = 'sample_name' AND cell_text NOT IN (FROM missing_tokens)
)
SELECT run_id, file_path,
       CASE WHEN unusable IS NULL THEN 'absent'
            WHEN wanted IS NULL THEN 'unlisted'
            WHEN unusable THEN 'unusable'
            ELSE 'ok' END AS status,
       if(wanted, absent_headers, NULL) AS absent_headers,
       if(wanted, data_lines, NULL) AS data_lines,
       if(wanted, short_lines, NULL) AS short_lines,
       if(wanted, long_lines, NULL) AS long_lines
FROM expected
FULL JOIN file_summaries USING (run_id, file_path)

-- The header and the non-empty data lines of every landed file, split. The header is record 0.
WITH kept AS (
    SELECT *, regexp_extract(file_path, '^04_READ_MAPPING/([^/]+)/', 1) AS folder
    FROM raw_file_lines
    QUALIFY line_text <> '' OR line_no = min(line_no) OVER (PARTITION BY run_id, file_path)
), split AS (
    SELECT run_id, file_path, line_no, folder AS file_sample,
           CASE file_path
               WHEN 'metadata.txt' THEN 'raw_manifest'
               WHEN '03_CLUSTERING/quality_summary.tsv' THEN 'raw_votu_summary'
               WHEN format('04_READ_MAPPING/{0}/{0}_CoverM.tsv', folder) THEN 'raw_coverage'
               WHEN '06_FUNCTIONAL_ANNOTATION/gene_annotation.tsv' THEN 'raw_genes'
           END AS table_name,
           [if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(chr(9) || line_text, '\t("(?:[^"]|"")*"|[^\t]*)', 1)]
               AS fields
    FROM kept
)
SELECT *, row_number() OVER in_file - 1 AS record_no, first(fields) OVER in_file AS headers,
       len(fields) - len(first(fields) OVER in_file) AS surplus
FROM split
WINDOW in_file AS (PARTITION BY run_id, file_path ORDER BY line_no)

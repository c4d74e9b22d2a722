-- uses: present_cells
WITH lines AS (
    SELECT table_name, run_id, file_sample, line_no,
           list(cell_text ORDER BY column_name) AS written,
           max(content) FILTER (column_name = CASE table_name
               WHEN 'raw_manifest' THEN 'sample_name'
               WHEN 'raw_genes' THEN 'viral_gene_id'
               ELSE 'contig_id' END) AS key_value
    FROM present_cells
    GROUP BY ALL
)
SELECT table_name, run_id, file_sample, key_value, count(*) AS line_count,
       count(DISTINCT written) AS variants, min(line_no) AS first_line, max(line_no) AS last_line
FROM lines
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING line_count > 1

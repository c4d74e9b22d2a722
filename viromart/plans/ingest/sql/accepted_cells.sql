-- The cells of the lines that the rest of their run vouches for.
-- uses: present_cells
WITH lines AS (
    SELECT table_name, run_id, file_sample, line_no,
           max(content) FILTER (column_name = 'sample_name') AS line_sample,
           max(content) FILTER (column_name = 'contig_id') AS contig,
           max(content) FILTER (column_name = 'viral_gene_id') AS gene
    FROM present_cells
    GROUP BY ALL
), judged AS (
    SELECT *,
           EXISTS (FROM lines m WHERE m.run_id = l.run_id AND m.line_sample = l.file_sample)
               AS listed,
           EXISTS (FROM lines s WHERE s.table_name = 'raw_votu_summary'
                                  AND s.run_id = l.run_id AND s.contig = l.contig) AS known
    FROM lines l
)
SELECT c.*, line_sample
FROM present_cells c
JOIN judged USING (table_name, run_id, file_sample, line_no)
WHERE CASE table_name WHEN 'raw_coverage' THEN known AND listed
                      WHEN 'raw_genes' THEN known AND gene IS NOT NULL
                      ELSE true END

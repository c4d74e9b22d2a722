-- uses: lines_of_good_annotations
FROM dim_gene_annotations
UNION ALL
SELECT (SELECT coalesce(max(gene_id), 0) FROM dim_gene_annotations) + serial,
       cell['viral_gene_id'], cell['contig_id'], cell['gene_number']::INT, cell['gene_start']::INT,
       cell['gene_end']::INT, cell['gene_length']::INT, cell['strand']::INT,
       cell['genomad_annotation'], cell['genomad_accession'], cell['genomad_score']::DECIMAL(10, 3),
       cell['genomad_evalue']::DOUBLE, cell['gc_content']::DECIMAL(5, 3), cell['rbs_motif'],
       cell['genomad_marker'], cell['virus_hallmark'], cell['amr_annotation']
FROM lines_of_good_annotations
JOIN (SELECT run_id, line_no, row_number() OVER (ORDER BY run_id, line_no) AS serial FROM raw_genes)
    USING (run_id, line_no)
WHERE table_name = 'raw_genes'

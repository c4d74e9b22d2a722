-- The cells of every readable line of the landed files, bound by header.
-- uses: file_summaries
SELECT table_name, run_id, file_sample, record_no AS line_no, column_name,
       fields[list_position(headers, header)] AS cell_text
FROM file_records
JOIN cell_rules USING (table_name)
SEMI JOIN (FROM file_summaries WHERE NOT unusable) USING (run_id, file_path)
WHERE record_no > 0 AND surplus <= 0

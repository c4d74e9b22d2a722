-- uses: checked_cells
SELECT table_name, run_id, file_sample, line_no, column_name, cell_text, problem
FROM checked_cells
WHERE problem IS NOT NULL

-- uses: checked_cells
SELECT table_name, run_id, line_no, column_name, filled AS bad_value
FROM checked_cells
WHERE is_not_allowed

-- The cells of landed runs in which every expected file that is present can be read whole.
-- uses: scan_optional_inputs
FROM file_cells
ANTI JOIN (FROM scan_optional_inputs WHERE status = 'unusable' OR long_lines > 0) USING (run_id)

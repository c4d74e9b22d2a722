-- One row per accepted line, with a map of its values.
-- uses: checked_cells
SELECT table_name, run_id, file_sample, line_no,
       map_from_entries(list((column_name, kept))) AS cell,
       count(*) FILTER (is_missing OR problem IS NOT NULL OR is_out_of_range OR is_not_allowed) > 0
           AS is_bad
FROM checked_cells
GROUP BY ALL

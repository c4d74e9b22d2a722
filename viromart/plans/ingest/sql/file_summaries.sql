-- One row per landed file, with the headers that it lacks and its numbers of lines.
-- uses: cell_rules, file_records
SELECT f.*,
       (SELECT coalesce(string_agg(header, ',' ORDER BY header), '') FROM cell_rules r
        WHERE r.table_name = f.table_name AND NOT list_contains(headers, header)) AS absent_headers,
       EXISTS (FROM cell_rules r WHERE r.table_name = f.table_name AND NOT is_optional
                                   AND NOT list_contains(headers, header)) AS unusable
FROM (
    SELECT run_id, file_path, table_name, file_sample, headers, count(*) - 1 AS data_lines,
           count(*) FILTER (surplus < 0) AS short_lines, count(*) FILTER (surplus > 0) AS long_lines
    FROM file_records
    GROUP BY ALL
) f

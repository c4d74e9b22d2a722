-- Accepted cells with the `kept` text of their stored value, and the rules that they break.
-- uses: cell_rules, accepted_cells
WITH parsed AS (
    SELECT *,
           places IS NOT NULL OR column_name = 'genomad_evalue' AS wants_number,
           regexp_full_match(content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
               AS is_number,
           try_cast(trim(content) AS DOUBLE) AS nearest,
           if(abs(nearest) < 1e-12, 0, try_cast(trim(content) AS DECIMAL(38, 24))) AS exact,
           CASE WHEN NOT is_number THEN NULL
                WHEN places = 0 THEN trunc(exact)::DECIMAL(30, 8)
                WHEN places = 2 THEN round(exact, 2)::DECIMAL(30, 8)
                WHEN places = 3 THEN round(exact, 3)::DECIMAL(30, 8)
                WHEN places = 4 THEN round(exact, 4)::DECIMAL(30, 8)
                WHEN places = 6 THEN round(exact, 6)::DECIMAL(30, 8)
                WHEN places = 8 THEN round(exact, 8)::DECIMAL(30, 8) END AS number,
           coalesce(content, if(column_name = 'cohort_type', line_sample, stand_in)) AS filled
    FROM accepted_cells
    JOIN cell_rules USING (table_name, column_name)
)
SELECT table_name, run_id, file_sample, line_no, column_name, cell_text, filled,
       CASE WHEN places IS NOT NULL THEN coalesce(number::VARCHAR, stand_in)
            ELSE left(filled, coalesce(size, length(filled))) END AS kept,
       is_required AND content IS NULL AS is_missing,
       CASE WHEN content IS NULL THEN NULL
            WHEN NOT wants_number THEN if(length(rtrim(content, ' ')) > size, 'too_long', NULL)
            WHEN NOT is_number THEN 'not_a_number'
            WHEN CASE WHEN places IS NULL THEN isfinite(nearest)
                      WHEN places = 0 THEN number BETWEEN -2147483648 AND 2147483647
                      ELSE abs(trunc(number)) < 10 ** (size - places) END THEN NULL
            ELSE 'overflow' END AS problem,
       CASE column_name WHEN 'completeness' THEN number NOT BETWEEN 0 AND 100
                        WHEN 'virus_score' THEN number NOT BETWEEN 0 AND 1
                        WHEN 'covered_fraction' THEN number NOT BETWEEN 0 AND 1.000001
                        WHEN 'raw_read_count' THEN number < 0 END AS is_out_of_range,
       CASE column_name WHEN 'cohort_type' THEN filled NOT IN ('ND', 'NT')
                        WHEN 'checkv_quality' THEN filled NOT IN (
                            'Complete', 'High-quality', 'Medium-quality', 'Low-quality',
                            'Not-determined') END AS is_not_allowed
FROM parsed

-- Every cell with its `content`, which is null where the cell is missing.
-- uses: missing_tokens, delivered_cells
SELECT *,
       CASE WHEN cell_text IN (FROM missing_tokens) THEN NULL
            WHEN column_name = 'provirus_coordinates' AND regexp_full_match(cell_text, '[\s\pZ]*')
                THEN NULL
            ELSE cell_text END AS content
FROM delivered_cells

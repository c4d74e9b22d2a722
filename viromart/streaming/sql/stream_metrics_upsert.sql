-- uses: good_lines as loaded_lines, merged_facts
FROM merged_facts WHERE lines_applied > 0

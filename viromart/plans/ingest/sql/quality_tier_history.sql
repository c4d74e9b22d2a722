-- uses: lines_of_good_summaries
WITH states AS (
    SELECT contig_id, checkv_quality, NULL::BIGINT AS from_run FROM dim_quality_benchmarks
    UNION ALL
    SELECT cell['contig_id'], arg_max(cell['checkv_quality'], line_no), run_id
    FROM lines_of_good_summaries
    GROUP BY ALL
), changes AS (
    FROM states
    QUALIFY checkv_quality IS DISTINCT FROM
        lag(checkv_quality) OVER (PARTITION BY contig_id ORDER BY from_run NULLS FIRST)
)
SELECT contig_id, (row_number() OVER timeline)::INT AS period_no, checkv_quality, from_run,
       lead(from_run) OVER timeline AS to_run
FROM changes
WINDOW timeline AS (PARTITION BY contig_id ORDER BY from_run NULLS FIRST)

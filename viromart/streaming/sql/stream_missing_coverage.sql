-- uses: missing_tokens
SELECT run_id, sample_name, count(c.line_no) AS coverage_lines,
       floor((epoch_us(min(c.received_at)) - epoch_us(min(listed_at))) / 1e6)::BIGINT
           AS wait_seconds,
       CASE WHEN coverage_lines = 0 THEN 'missing'
            WHEN wait_seconds > 172800 THEN 'late'
            ELSE 'on_time' END AS status
FROM (
    SELECT run_id, sample_name, min(received_at) AS listed_at
    FROM raw_manifest
    WHERE sample_name NOT IN (FROM missing_tokens)
    GROUP BY ALL
)
LEFT JOIN raw_coverage c USING (run_id, sample_name)
GROUP BY run_id, sample_name

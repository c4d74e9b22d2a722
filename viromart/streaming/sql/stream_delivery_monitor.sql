SELECT make_timestamp(epoch_us(produced_at))::DATE AS produced_day, count(*) AS line_count,
       count(DISTINCT (run_id, sample_name)) AS file_count,
       count(*) FILTER (delay > 86400) AS late_lines,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(produced_at)) / 1e6 AS delay FROM raw_coverage)
GROUP BY ALL

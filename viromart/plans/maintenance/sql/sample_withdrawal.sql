-- uses: named_facts
SELECT contig_id, count(*) FILTER (withdrawn) AS facts_removed,
       coalesce(sum(raw_read_count) FILTER (withdrawn), 0)::BIGINT AS reads_removed,
       count(*) FILTER (NOT withdrawn) AS facts_left
FROM (
    SELECT *, EXISTS (FROM delete_requests WHERE target_kind = 'sample'
               AND target_key = sample_name)
        AS withdrawn
    FROM named_facts
)
GROUP BY ALL
HAVING facts_removed > 0

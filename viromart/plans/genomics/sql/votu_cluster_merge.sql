-- uses: cluster_membership
WITH RECURSIVE links AS (
    SELECT DISTINCT a.contig_id, b.contig_id AS other
    FROM cluster_membership a JOIN cluster_membership b USING (member_id)
), connected AS (
    FROM links
    UNION
    SELECT c.contig_id, l.other FROM connected c JOIN links l ON l.contig_id = c.other
)
SELECT c.contig_id, first(other ORDER BY virus_length_bp DESC NULLS LAST, other) AS representative,
       count(*) AS group_size
FROM connected c
LEFT JOIN dim_quality_benchmarks q ON q.contig_id = c.other
GROUP BY ALL

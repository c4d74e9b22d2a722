-- uses: lines_of_good_mappings as loaded_lines, named_facts, delivered_facts
WITH stored_values AS (
    FROM (
        SELECT sample_name, contig_id, rpkm AS old_rpkm,
               COLUMNS('depth|^cover|_length|read_count|per_base|^rpkm|tpm')::DECIMAL(30, 8)
        FROM named_facts
    ) UNPIVOT INCLUDE NULLS (
        amount FOR measure IN (COLUMNS(* EXCLUDE (sample_name, contig_id, old_rpkm))))
), compared AS (
    SELECT *, amount IS DISTINCT FROM latest[measure]::DECIMAL(30, 8) AS differs,
           measure IN ('mean_depth', 'rpkm', 'raw_read_count', 'covered_fraction') AS updatable
    FROM stored_values JOIN delivered_facts USING (sample_name, contig_id)
)
SELECT sample_name, contig_id, last_run AS run_id,
       coalesce(string_agg(measure, ',' ORDER BY measure) FILTER (differs AND updatable), '')
           AS refreshed,
       coalesce(string_agg(measure, ',' ORDER BY measure) FILTER (differs AND NOT updatable), '')
           AS left_stale,
       old_rpkm, rpkm AS new_rpkm
FROM compared
GROUP BY ALL

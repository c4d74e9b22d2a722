-- uses: missing_tokens
SELECT contig_id, votu_id, false AS is_new FROM dim_viral_taxonomy
UNION ALL
SELECT contig_id,
       (SELECT coalesce(max(votu_id), 0) FROM dim_viral_taxonomy)
           + row_number() OVER (ORDER BY min((run_id, line_no))),
       true
FROM raw_votu_summary ANTI JOIN dim_viral_taxonomy USING (contig_id)
WHERE contig_id NOT IN (FROM missing_tokens)
GROUP BY contig_id

-- Cuts each contig at every gene boundary, and asks of each stretch whether a gene covers it.
WITH kept AS (
    SELECT g.*, virus_length_bp::BIGINT AS size
    FROM dim_gene_annotations g JOIN dim_quality_benchmarks USING (contig_id)
    QUALIFY gene_id = max(gene_id) OVER (PARTITION BY contig_id, viral_gene_id)
), spans AS (
    SELECT contig_id, greatest(gene_start, 1) AS opens, least(gene_end, size) + 1 AS closes
    FROM kept
    WHERE gene_start <= gene_end AND opens < closes
), cuts(contig_id, place) AS (
    SELECT contig_id, unnest([opens, closes]) FROM spans
    UNION
    SELECT contig_id, unnest([1, greatest(size, 0) + 1]) FROM kept
), stretches AS (
    SELECT contig_id, lead(place) OVER (PARTITION BY contig_id ORDER BY place) - place AS bases,
           EXISTS (FROM spans s WHERE s.contig_id = c.contig_id AND opens <= place
               AND place < closes)
               AS covered
    FROM cuts c
), coverage AS (
    SELECT contig_id, coalesce(sum(bases) FILTER (covered), 0)::BIGINT AS coding_bp,
           coalesce(max(bases) FILTER (NOT covered), 0) AS longest_gap_bp
    FROM stretches
    GROUP BY ALL
), switches AS (
    SELECT contig_id FROM kept
    WHERE strand IN (1, -1) AND gene_start IS NOT NULL
    QUALIFY strand <> lag(strand) OVER (PARTITION BY contig_id ORDER BY gene_start, gene_id)
)
SELECT contig_id, genes, coding_bp, CASE WHEN size > 0 THEN coding_bp / size END AS coding_density,
       longest_gap_bp,
       (SELECT count(*) FROM switches s WHERE s.contig_id = c.contig_id) AS strand_switches
FROM (SELECT contig_id, size, count(*) AS genes FROM kept GROUP BY ALL) c
JOIN coverage USING (contig_id)

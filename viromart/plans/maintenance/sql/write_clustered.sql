WITH facts AS (
    FROM fact_votu_metrics JOIN dim_quality_benchmarks USING (quality_id)
)
SELECT checkv_quality, count(*) AS contigs, count(votu_id) AS votus,
       (SELECT count(*) FROM dim_gene_annotations JOIN dim_quality_benchmarks g USING (contig_id)
        WHERE g.checkv_quality = q.checkv_quality) AS gene_rows,
       (SELECT count(*) FROM facts f WHERE f.checkv_quality = q.checkv_quality) AS fact_rows,
       (SELECT count(*) FROM facts f
        WHERE f.checkv_quality = q.checkv_quality AND covered_fraction >= 0.75) AS covered_facts,
       (SELECT max(rpkm) FROM facts f
        WHERE f.checkv_quality = q.checkv_quality AND covered_fraction >= 0.75) AS max_covered_rpkm
FROM dim_quality_benchmarks q
LEFT JOIN dim_viral_taxonomy USING (contig_id)
GROUP BY checkv_quality

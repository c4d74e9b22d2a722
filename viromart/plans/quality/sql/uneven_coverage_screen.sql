-- uses: named_facts
SELECT contig_id, count(*) AS facts_checked, count(*) FILTER (breadth_ratio < 0.5) AS uneven_facts,
       avg(breadth_ratio) AS mean_breadth_ratio
FROM (
    SELECT contig_id, covered_fraction / (1 - exp(-mean_depth)) AS breadth_ratio
    FROM named_facts
    WHERE mean_depth > 0 AND covered_fraction IS NOT NULL
)
GROUP BY ALL

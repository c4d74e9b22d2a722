-- uses: detections
SELECT t.contig_id, t.predicted_taxonomy,
       count(*) FILTER (cohort_type = 'ND') AS samples_nd,
       count(*) FILTER (cohort_type = 'NT') AS samples_nt,
       max(rpkm) AS max_rpkm
FROM dim_viral_taxonomy t
LEFT JOIN detections USING (votu_id)
WHERE starts_with(t.predicted_taxonomy || ';', 'Viruses;Keldoviria;')
GROUP BY ALL

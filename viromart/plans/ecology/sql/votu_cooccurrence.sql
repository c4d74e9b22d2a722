-- uses: detections
WITH prevalent AS (
    SELECT contig_id, list(sample_id) AS carriers, (SELECT count(*) FROM dim_samples)::DOUBLE AS n
    FROM detections
    GROUP BY contig_id
    HAVING 20 * count(*) >= (SELECT count(*) FROM dim_samples)
)
SELECT a.contig_id AS contig_a, b.contig_id AS contig_b,
       len(a.carriers) AS samples_a, len(b.carriers) AS samples_b,
       len(list_intersect(a.carriers, b.carriers)) AS samples_both,
       samples_both / (samples_a + samples_b - samples_both) AS jaccard,
       (a.n * samples_both - samples_a * samples_b)
           / nullif(sqrt(samples_a * samples_b * (a.n - samples_a) * (a.n - samples_b)), 0) AS phi
FROM prevalent a
JOIN prevalent b ON a.contig_id < b.contig_id

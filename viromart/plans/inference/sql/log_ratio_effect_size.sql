-- uses: detections
WITH cohorts AS (
    SELECT contig_id, cohort_type, count(*) AS carriers, avg(log_ratio) AS mean,
           var_samp(log_ratio) * (carriers - 1) AS squares
    FROM (SELECT *, ln(rpkm) - avg(ln(rpkm)) OVER (PARTITION BY sample_id) AS log_ratio
        FROM detections)
    GROUP BY contig_id, cohort_type
    HAVING carriers >= 2
), paired AS (
    SELECT contig_id, nd.carriers AS carriers_nd, nt.carriers AS carriers_nt,
           nd.mean AS mean_nd, nt.mean AS mean_nt,
           sqrt((nd.squares + nt.squares) / (nd.carriers + nt.carriers - 2)) AS deviation
    FROM cohorts nd JOIN cohorts nt USING (contig_id)
    WHERE nd.cohort_type = 'ND' AND nt.cohort_type = 'NT'
)
SELECT * EXCLUDE (deviation),
       CASE WHEN deviation >= 1e-9 THEN (mean_nd - mean_nt) / deviation END AS effect_size
FROM paired

-- uses: detections
WITH strata AS (
    SELECT study_accession, count(*) FILTER (cohort_type = 'ND') AS cases, count(*)::DOUBLE AS n
    FROM dim_samples
    GROUP BY ALL
    HAVING count(DISTINCT cohort_type) = 2
), counts AS (
    SELECT contig_id, n, count(*) FILTER (cohort_type = 'ND') AS a, cases - a AS b,
           count(*) FILTER (cohort_type = 'NT') AS c, n - cases - c AS d
    FROM detections x
    JOIN strata s ON s.study_accession IS NOT DISTINCT FROM x.study_accession
    GROUP BY contig_id, s.study_accession, n, cases
), pooled AS (
    SELECT contig_id, sum(a)::BIGINT AS carriers_nd, sum(c)::BIGINT AS carriers_nt,
           sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
           sum(a - (a + b) * (a + c) / n) ** 2
               / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))), 0)
                   AS chi_square
    FROM counts
    GROUP BY ALL
)
SELECT * REPLACE (if(chi_square < 1e-12, 0, chi_square) AS chi_square) FROM pooled

-- uses: detections
WITH samples AS (
    SELECT sample_name, study_accession, cohort_type, sample_rpkm, count(*) AS votus
    FROM detections GROUP BY ALL
), common AS (
    SELECT a.sample_name AS sample_a, b.sample_name AS sample_b, count(*) AS votus,
           sum(a.rpkm + b.rpkm - abs(a.rpkm - b.rpkm)) AS agreement
    FROM detections a JOIN detections b USING (study_accession, votu_id)
    GROUP BY ALL
)
SELECT a.sample_name AS sample_a, b.sample_name AS sample_b, a.study_accession,
       a.cohort_type = b.cohort_type AS same_cohort, coalesce(c.votus, 0) AS shared_votus,
       1 - shared_votus / (a.votus + b.votus - shared_votus) AS jaccard_distance,
       1 - coalesce(agreement, 0) / (a.sample_rpkm + b.sample_rpkm) AS bray_curtis
FROM samples a
JOIN samples b ON a.study_accession = b.study_accession AND a.sample_name < b.sample_name
LEFT JOIN common c ON c.sample_a = a.sample_name AND c.sample_b = b.sample_name

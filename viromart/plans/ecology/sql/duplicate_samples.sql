-- uses: detections
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS size FROM detections QUALIFY size >= 10
)
SELECT a.sample_name AS sample_a, b.sample_name AS sample_b, count(*) AS shared_votus,
       count(*) / (max(a.size + b.size) - count(*)) AS jaccard,
       a.cohort_type = b.cohort_type AS same_cohort
FROM sized a
JOIN sized b ON a.votu_id = b.votu_id AND a.sample_name < b.sample_name
GROUP BY ALL
HAVING jaccard >= 0.8::DOUBLE

-- uses: detections
SELECT sample_name, cohort_type, count(p) AS richness, 0 - sum(p * ln(p)) AS shannon,
       1 / sum(p * p) AS inverse_simpson,
       CASE WHEN richness > 1 THEN shannon / ln(richness) END AS evenness
FROM dim_samples
LEFT JOIN (SELECT sample_id, rpkm / sample_rpkm AS p FROM detections) USING (sample_id)
GROUP BY sample_name, cohort_type

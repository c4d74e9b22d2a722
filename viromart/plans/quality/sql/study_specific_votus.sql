-- uses: detections
WITH studies AS (
    SELECT study_accession, count(*) AS inside, sum(count(*)) OVER () - count(*) AS outside
    FROM dim_samples
    GROUP BY study_accession
), carried AS (
    SELECT contig_id, study_accession, count(*) AS carriers,
           sum(count(*)) OVER (PARTITION BY contig_id) - count(*) AS elsewhere
    FROM detections
    GROUP BY contig_id, study_accession
)
SELECT contig_id, study_accession, carriers, carriers / inside AS prevalence,
       elsewhere / outside AS prevalence_elsewhere
FROM carried
JOIN studies USING (study_accession)
WHERE carriers >= 3 AND outside > 0 AND carriers * outside >= 10 * elsewhere * inside
